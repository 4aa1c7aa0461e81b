"""Token files: a corpus stored as one stream of token ids, sorted by ``doc_id`` and split into range-coded blocks.

The files are Parquet with one row per block, so Spark can commit and split them on any file system. Each row holds the
block's ``part``, the ``offset`` of its first id within that partition, its ``n_tokens``, the ``doc_ids`` and
``lengths`` of its documents, and the ``coded`` ids (see ``range_coder``). Blocks can be decoded independently.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.arrays import RaggedArray, lengths_to_offsets
from flagfall.llm.range_coder import decode_block, encode_block
from flagfall.llm.tasks import map_batches, rebatch_by_text_size
from flagfall.llm.tokenizer import SharedTokenizer
from flagfall.operators.joins import broadcast_if_small
from flagfall.session import create_local_df

BLOCK_IDS = 1 << 22

# A task already buffers a full block of ids, so it can afford to tokenize about half a block's text per batch.
_BATCH_BYTES = 5 << 20

_BLOCK_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"

# Rows are several megabytes each and already compressed, so keep row groups small and disable compression.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write the token ids to a new directory.

    Documents are never split across blocks, so a very long one produces an oversized block. Null or empty text encodes
    to just ``end_id``. Null ``doc_id`` values sort first, and rows with duplicate ones are all written, ordered by
    text hash. Other columns are ignored, and empty input produces files with no blocks.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    sort_keys = ["doc_id", "text_hash"]
    texts_df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks_df = map_batches(
        sorted_df,
        functools.partial(_write_part, tokenizer, end_id, block_ids),
        _BLOCK_SCHEMA,
    )
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``, including the end id.

    A corrupt block fails the read.
    """
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    sizes = dict(sorted(blocks_df.groupBy("part").agg(F.sum("n_tokens")).collect()))
    offsets = zip(sizes, lengths_to_offsets(list(sizes.values())).tolist())
    parts_df = broadcast_if_small(
        create_local_df(spark, offsets, {"part": "int", "part_start": "bigint"}),
        len(sizes),
    )
    joined_df = blocks_df.join(parts_df, "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )
    return map_batches(
        joined_df,
        _read_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_part(
    tokenizer: SharedTokenizer,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, doc_tokens in _fill_blocks(tokenizer, block_ids, batches):
        ids = np.insert(doc_tokens.data, doc_tokens.offsets[1:], end_id)
        encoded = encode_block(ids, max(tokenizer.vocabulary_size, end_id + 1))
        yield [partition_id], [offset], [len(ids)], [doc_ids], [
            doc_tokens.lengths + 1
        ], [encoded]
        offset += len(ids)


def _fill_blocks(
    tokenizer: SharedTokenizer, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[list[int | None], RaggedArray]]:
    doc_ids, doc_tokens, token_count = [], [], 0
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer.encoder.encode(batch["text"])
        ):
            doc_ids.append(doc_id)
            doc_tokens.append(ids)
            token_count += len(ids) + 1
            if token_count >= block_ids:
                yield doc_ids, RaggedArray.join(doc_tokens)
                doc_ids, doc_tokens, token_count = [], [], 0
    if doc_ids:
        yield doc_ids, RaggedArray.join(doc_tokens)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start, doc_ids, lengths, encoded in zip(
            *batch.select(["start", "doc_ids", "lengths", "coded"]).columns
        ):
            ids = RaggedArray(
                decode_block(encoded.as_py()),
                lengths_to_offsets(lengths.values.to_numpy()),
            )
            yield doc_ids.values, start.as_py() + ids.offsets[
                :-1
            ], ids.lengths, ids.to_binary()
