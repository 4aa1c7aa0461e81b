"""Byte-level BPE with chunk deduplication: a passage is encoded once, however many documents contain it.

Texts are split into content-defined chunks, and chunk hashes are counted across the corpus. Documents with no shared
chunks are encoded map-side, without a shuffle. Each shared chunk is encoded once and joined back to the documents that
use it. A chunk boundary may fall inside a token, so the text around it is re-encoded until the ids match on both sides.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import RaggedArray
from flagfall.llm.bloom import BloomFilter
from flagfall.llm.chunking import Chunker, digests
from flagfall.llm.tasks import apply_to_texts, map_batches, rebatch_by_text_size
from flagfall.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    BATCH_BYTES,
    SharedTokenizer,
    WordEncoder,
    find_word_boundaries,
)
from flagfall.operators.joins import look_up, estimate_size_in_rows
from flagfall.workspace import materialize, scratch

_ENCODED_SCHEMA = "doc_id bigint, ids binary, reused_chunks int"


def encode_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    chunker: Chunker = Chunker(),
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, the token ``ids`` of its full text, and its ``reused_chunks`` count.

    Null or empty text yields no tokens. Rows with a null or duplicate ``doc_id`` each get their own result, and other
    columns are ignored. The input is scanned three times. The tokenizer must be lossless: byte-level, no normalizer.

    ``round_trip`` adds a ``decoded`` text column, avoiding the second Python worker per task a later step would need.
    """
    if not tokenizer.encoder.is_lossless:
        raise ValueError("the tokenizer must be byte-level and have no normalizer")

    def apply_encoder(
        df: DataFrame, encode: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
    ) -> DataFrame:
        def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (
                (doc_ids, ids, num_reused, _decode(tokenizer, ids))
                for doc_ids, ids, num_reused in encode(batches)
            )

        if round_trip:
            return map_batches(
                df, encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string"
            )
        return map_batches(df, encode, _ENCODED_SCHEMA)

    texts = docs.select("doc_id", "text")
    shared = _build_shared_chunk_filter(texts, chunker)
    unshared = apply_encoder(
        texts, functools.partial(_encode_unshared, tokenizer, chunker, shared)
    )

    # Split each document into its shared ``chunks``, the remaining ``text``, and the insertion offsets (``gaps``).
    split_docs = materialize(
        map_batches(
            texts,
            functools.partial(_split_on_shared_chunks, chunker, shared),
            "doc_id bigint, text binary, gaps array<int>, digests array<binary>, chunks array<binary>",
        ).withColumn("number", F.monotonically_increasing_id())
    )
    token_ids = apply_to_texts(
        lambda batch: tokenizer.encoder.encode(batch).to_binary(),
        "binary",
        "chunk",
        BATCH_BYTES,
    )
    chunk_lookup = materialize(
        split_docs.select(
            F.inline(F.arrays_zip("digests", "chunks")).alias("digest", "chunk")
        )
        .dropDuplicates(["digest"])
        .select("digest", token_ids.alias("ids"))
    )
    chunk_refs = split_docs.select(
        "number", F.posexplode("digests").alias("place", "digest")
    )
    chunk_ids_by_doc = (
        look_up(
            chunk_refs,
            chunk_lookup,
            "digest",
            ["number"],
            side_rows=estimate_size_in_rows(chunk_lookup, F.length("ids")),
        )
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias(
                "chunk_ids"
            )
        )
    )
    doc_parts = split_docs.join(chunk_ids_by_doc, "number").select(
        "doc_id", "text", "gaps", "chunk_ids"
    )
    return unshared.union(
        apply_encoder(doc_parts, functools.partial(_reassemble_documents, tokenizer))
    )


def decoded(ids: Column | str, tokenizer: SharedTokenizer) -> Column:
    """Decode token ids, including special tokens. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return apply_to_texts(functools.partial(_decode, tokenizer), "string", ids)


def _decode(tokenizer: SharedTokenizer, sequences: pa.Array) -> pa.Array:
    token_ids = RaggedArray.of(sequences, TOKEN_ID_DTYPE)
    tokens = RaggedArray.of(tokenizer.encoder.token_bytes.take(token_ids.data))
    texts = RaggedArray(tokens.data, tokens.offsets[token_ids.offsets])
    try:
        return texts.to_binary().cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.tobytes().decode(errors="replace") for text in texts])


def reencode_boundaries(
    encoder: WordEncoder, parts: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge consecutive, independently encoded parts into the token ids of the full text.

    A window around each split is re-encoded and widened until its first and last tokens match the existing ones.
    Windows end on word boundaries, which BPE merges never cross, so the result is exact.
    """
    joined = RaggedArray.join(parts)
    ids = joined.data
    tokens = RaggedArray.of(encoder.token_bytes.take(joined.data))
    boundaries = np.concatenate(
        [
            [0],
            np.searchsorted(tokens.offsets, find_word_boundaries(tokens.data)),
            [len(ids)],
        ]
    )
    segments, cursor = [], 0
    for split, boundary_index in zip(
        joined.offsets.tolist(), np.searchsorted(boundaries, joined.offsets).tolist()
    ):
        if split < cursor or boundaries[boundary_index] == split:
            continue
        for margin in (2**power for power in itertools.count()):
            start, end = boundaries.take(
                [boundary_index - 1 - margin, boundary_index + margin], mode="clip"
            ).clip(cursor)
            window = (
                tokens.data[tokens.offsets[start] : tokens.offsets[end]]
                .tobytes()
                .decode()
            )
            window_ids = np.array(encoder.encode_afresh(window), TOKEN_ID_DTYPE)
            if (start == cursor or window_ids[0] == ids[start]) and (
                end == len(ids) or window_ids[-1] == ids[end - 1]
            ):
                break
        segments += [ids[cursor:start], window_ids]
        cursor = end
    return np.concatenate([*segments, ids[cursor:]])


def _build_shared_chunk_filter(texts: DataFrame, chunker: Chunker) -> BloomFilter:
    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches):
            chunks = chunker.cut(RaggedArray.of(batch["text"]))
            yield (digests(chunks)[chunks.lengths >= chunker.min_bytes, 0],)

    duplicates = (
        map_batches(texts.select("text"), hash_chunks, "hash bigint")
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    with scratch(texts.sparkSession) as temp_dir:
        return BloomFilter.of(
            materialize(duplicates, (temp_dir / "hashes").path), "hash"
        )


def _find_shared_spans(
    texts: RaggedArray, chunker: Chunker, shared: BloomFilter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, end offsets and digests of the chunks that pass the Bloom filter."""
    chunks = chunker.cut(texts)
    hashes = digests(chunks)
    candidates = shared.select(hashes[:, 0])
    return (
        chunks.offsets[candidates],
        chunks.offsets[candidates + 1],
        hashes[candidates],
    )


def _encode_unshared(
    tokenizer: SharedTokenizer,
    chunker: Chunker,
    shared: BloomFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        texts = RaggedArray.of(batch["text"])
        starts, _, _ = _find_shared_spans(texts, chunker, shared)
        unshared = batch.take(np.setdiff1d(np.arange(len(texts)), texts.owners(starts)))
        yield unshared["doc_id"], tokenizer.encoder.encode(
            unshared["text"]
        ).to_binary(), np.zeros(len(unshared), np.int32)


def _split_on_shared_chunks(
    chunker: Chunker, shared: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches):
        texts, doc_ids = RaggedArray.of(batch["text"]), batch["doc_id"].to_pylist()
        starts, ends, hashes = _find_shared_spans(texts, chunker, shared)
        rows = []
        for row, (first, last) in enumerate(
            itertools.pairwise(np.searchsorted(starts, texts.offsets).tolist())
        ):
            if first < last:
                boundaries = np.sort(
                    [
                        *starts[first:last],
                        *ends[first:last],
                        *texts.offsets[row : row + 2],
                    ]
                )
                parts = [part.tobytes() for part in RaggedArray(texts.data, boundaries)]
                unshared, chunks = parts[::2], parts[1::2]
                gaps = list(itertools.accumulate(map(len, unshared[:-1])))
                rows.append(
                    (
                        doc_ids[row],
                        b"".join(unshared),
                        gaps,
                        list(map(bytes, hashes[first:last])),
                        chunks,
                    )
                )
        if rows:
            yield tuple(zip(*rows))


def _reassemble_documents(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        encoder = tokenizer.encoder
        texts = RaggedArray.of(batch["text"])
        counts = batch["gaps"].value_lengths().to_numpy()
        gaps = batch["gaps"].flatten().to_numpy() + np.repeat(
            texts.offsets[:-1], counts
        )
        unshared_ids = iter(
            encoder.encode(
                RaggedArray(
                    texts.data, np.sort(np.append(texts.offsets, gaps))
                ).to_binary()
            )
        )
        chunk_ids = iter(RaggedArray.of(batch["chunk_ids"].flatten(), TOKEN_ID_DTYPE))
        documents = []
        for count in counts:
            parts = [next(unshared_ids)]
            for _ in range(count):
                parts += [next(chunk_ids), next(unshared_ids)]
            documents.append(reencode_boundaries(encoder, parts))
        yield batch["doc_id"], RaggedArray.join(documents).to_binary(), counts
