"""Batch tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once.

BPE never merges across a *word boundary*: before a space or newline that follows a visible character, after such a
newline if a letter comes next, and between a letter and punctuation. A text's token ids are therefore the concatenation
of its words' ids. Throughout this package, token id sequences are byte strings of little-endian unsigned 32-bit
integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from flagfall.llm.arrays import RaggedArray, hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each distinct word is looked up once per batch, so larger batches are faster, at about 60 MB of memory per MB of text.
BATCH_BYTES = 1 << 20

_SLOT_BITS = 22
_MAX_REMEMBERED_BYTES = 64 << 20

# Latin, Greek and Cyrillic, whose letters do not combine with each other.
_ALPHABETS = range(0x530)

# Apostrophes and the punctuation used in special tokens never start a word.
_MAY_BEGIN_WORD = bytes(chr(byte) in ' \n.,;:!?"#$%&()*+-/=@' for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's  a test, isn't it?\n\n 1234 5 a.b.\nNext x...y camelCase Über  café; ΟΔΟΣ 語 é   \tend. "


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return sorted word boundary offsets in UTF-8 data, omitting those after a character that may be whitespace."""
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_MAY_BEGIN_WORD), bool)
        )
        + 1
    )
    prev1 = data.take(candidates - 1)
    is_boundary = _IS_LETTER.take(prev1)
    unresolved = np.flatnonzero(~is_boundary)
    prev1, prev2, prev3 = (
        data.take(candidates[unresolved] - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    lead_byte = np.where(prev2 >= 0xC0, prev2, prev3)
    is_visible = np.where(
        prev1 < 0x80, prev1 > 0x20, ~np.isin(lead_byte, (0xC2, 0xE1, 0xE2, 0xE3))
    )
    is_boundary[unresolved] = is_visible & (data[candidates[unresolved]] <= ord(" "))
    boundaries = candidates[is_boundary]
    line_starts = boundaries[data[boundaries] == ord("\n")] + 1
    line_starts = line_starts[_IS_LETTER[data.take(line_starts, mode="clip")]]
    return np.insert(boundaries, np.searchsorted(boundaries, line_starts), line_starts)


class WordEncoder:
    """Tokenizer wrapper with a 64 MB word cache. Does not add special tokens, pad or truncate."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        self._spelling = self._letter_spelling()
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spelling)).strip()}]+"
        )
        self._forget()

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.library.to_str(),)

    @property
    def is_lossless(self) -> bool:
        return self.library.normalizer is None and isinstance(
            self.library.decoder, decoders.ByteLevel
        )

    @functools.cached_property
    def token_bytes(self) -> pa.Array:
        """Raw bytes per token id. The vocabulary stores visible Latin-1 bytes as is and maps the rest from U+0100."""
        invisible_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(invisible_bytes, start=0x100))
        added = {
            idx: token.content.encode()
            for idx, token in self.library.get_added_tokens_decoder().items()
        }
        vocab_bytes = (
            added.get(idx)
            or self.library.id_to_token(idx)
            .translate(unicode_to_byte)
            .encode("latin-1")
            for idx in range(self.library.get_vocab_size())
        )
        return pa.array(vocab_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text encodes to an empty sequence."""
        packed = RaggedArray.of(texts)
        is_boundary = np.zeros(len(packed.data) + 1, bool)
        is_boundary[find_word_boundaries(packed.data)] = is_boundary[packed.offsets] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(RaggedArray(packed.data, boundaries).to_binary())
        ids = RaggedArray.of(
            self._recall(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return RaggedArray(
            ids.data, ids.offsets[np.searchsorted(boundaries, packed.offsets)]
        )

    def encode_afresh(self, text: str) -> list[int]:
        """Encode a text with the underlying tokenizer, bypassing the cache."""
        return self.library.encode(text, add_special_tokens=False).ids

    def _letter_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        pieces_by_code = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in _ALPHABETS
            if chr(code).isalpha()
        }
        letters = {
            code: pieces[0][1:-1]
            for code, pieces in pieces_by_code.items()
            if len(pieces) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0][:-1], **letters}

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode words. A letters-only word is one pre-token and goes directly to the model at a third of the cost."""
        tokenize = self.library.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            if self._plain_word.fullmatch(word):
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self.encode_afresh(word)
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def _forget(self) -> None:
        self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, encoding cache misses. Words are compared to detect hash collisions."""
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        packed = RaggedArray.of(words)
        slots = (
            hash_spans(packed.data, packed.offsets[:-1], packed.lengths)
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        entries = self._entry_of_slot.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            new_words = words.take(misses)
            new_ids = self._encode_words(
                new_words.cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids.to_binary()])
            self._entry_of_slot[slots[misses]] = entries[misses]
        return self._ids.take(entries)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast once to the executors. A Python worker reuses its encoder until it runs unrelated work."""

    broadcast: Broadcast
    vocabulary_size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        """Load a local ``tokenizer.json``, rejecting it if a probe shows that a word's encoding depends on context."""
        encoder = WordEncoder(Path(path).read_text(encoding="utf-8"))
        added_tokens = encoder.library.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens), "a"])
        if not np.array_equal(
            encoder.encode(pa.array([probe])).data, encoder.encode_afresh(probe)
        ):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )
        return cls(
            spark.sparkContext.broadcast(encoder), encoder.library.get_vocab_size()
        )

    @property
    def encoder(self) -> WordEncoder:
        return self.broadcast.value
