"""NumPy views of Arrow batches for vectorized text processing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in a flat buffer: sequence ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View string or binary values as sequences of ``dtype``. Nulls become empty sequences."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def join(cls, sequences: Sequence[np.ndarray]) -> RaggedArray:
        return cls(
            np.concatenate(sequences),
            lengths_to_offsets([len(sequence) for sequence in sequences]),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.data[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.data.itemsize),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.data)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def odd_constants(count: int, family: int = 0) -> np.ndarray:
    """Generate pseudorandom odd multipliers that are stable across machines and runs."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + (family << 32)) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, in blocks of eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_tail_blocks)
    offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_blocks = blocks[starts[span_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - offsets, mode="clip"
    )
    np.add.at(hashes, span_ids, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
    return mix64(hashes)


def hash_words(texts: RaggedArray, is_word_byte: np.ndarray) -> RaggedArray:
    """Hash each text's words: runs of bytes flagged in the 256-entry ``is_word_byte``, which must exclude the space."""
    delimited = np.insert(texts.data, texts.offsets[1:], ord(" "))
    starts, ends = find_true_runs(is_word_byte.take(delimited))
    word_offsets = np.searchsorted(
        starts, texts.offsets + np.arange(len(texts.offsets))
    )
    return RaggedArray(hash_spans(delimited, starts, ends - starts), word_offsets)


def hash_windows(
    words: np.ndarray, offsets: Sequence[int], family: int = 0
) -> np.ndarray:
    """Hash the words at the given ``offsets`` from every position, zero-padding past the end."""
    total = np.zeros_like(words)
    for offset, multiplier in zip(offsets, odd_constants(len(offsets), family)):
        shifted = words[offset:]
        total[: len(shifted)] += shifted * multiplier
    return mix64(total)
