"""Range-partition rows into shards of nearly equal byte size using sampled splitters.

Keys are sampled in proportion to their size, and the sample quantiles become range boundaries. Exact range sizes are
then computed. A range that is too large for a task, or straddles a shard boundary by too much, is resampled and split
again. Planning uses only keys and sizes; the records themselves are shuffled once.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.llm.arrays import lengths_to_offsets
from flagfall.llm.tasks import apply_arrow
from flagfall.workspace import materialize, scratch

PART_BYTES = 512 << 20

_MIN_SUBRANGES = 16
_SAMPLES_PER_SUBRANGE = 8
_MIN_KEY = -(1 << 63)

# The last byte of a splitter indicates whether the boundary falls before or after its key.
_BEFORE, _AFTER = 1, 2


@dataclass(frozen=True)
class _KeyRanges:
    """The ``splitters`` between consecutive key ranges, and each range's byte, row and distinct key counts."""

    splitters: np.ndarray
    bytes: np.ndarray
    rows: np.ndarray
    keys: np.ndarray


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    sort_key: Sequence[Column],
    tolerance: float = 0.002,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``shard`` and ``slot``, ordered by a ``sort_key`` of one or more integers. Slots are contiguous from 0.

    A shard's total ``size`` deviates from the mean by at most the relative ``tolerance``, or by the size of the largest
    key. Each output partition is a contiguous range of one shard, at most about twice ``part_bytes`` in size. The
    planner holds a few hundred keys per shard and partition, regardless of the row count.

    Rows with equal keys, such as duplicates, get consecutive slots in one shard, so append an id to the key to allow
    a large group to be split. Null keys sort first, and sizes that are null or below 1 count as 1. Shards may be empty
    if there are too few keys. Existing ``shard`` or ``slot`` columns are replaced, and all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    key_cols = [f"key_{i}" for i in range(len(sort_key))]
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.greatest(size, F.lit(1)).cast("bigint").alias("bytes"),
        *(
            F.coalesce(column.cast("bigint"), F.lit(_MIN_KEY)).alias(name)
            for column, name in zip(sort_key, key_cols)
        ),
    )
    with scratch(spark) as folder:
        weights = keyed_df.groupBy(key_cols).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        ranges = _find_ranges(
            materialize(weights, (folder / "weights").path),
            key_cols,
            num_shards,
            tolerance,
            part_bytes,
        )

    byte_offsets = lengths_to_offsets(ranges.bytes)
    row_offsets = lengths_to_offsets(ranges.rows)
    midpoints = (byte_offsets[:-1] + ranges.bytes / 2) / max(byte_offsets[-1], 1)
    shard_ids = np.minimum(midpoints * num_shards, num_shards - 1).astype(np.int64)
    shard_starts = np.searchsorted(shard_ids, shard_ids)
    part_in_shard = (byte_offsets[:-1] - byte_offsets[shard_starts]) // part_bytes
    part_starts = np.flatnonzero(
        np.diff(shard_ids, prepend=-1) | np.diff(part_in_shard, prepend=-1)
    )
    assignment = _lookup_range_values(
        spark,
        key_cols,
        ranges.splitters[part_starts[1:] - 1],
        part=np.arange(len(part_starts)),
        shard=shard_ids[part_starts],
        first_slot=(row_offsets[:-1] - row_offsets[shard_starts])[part_starts],
    )
    assigned_df = keyed_df.withColumn("place", assignment).withColumn(
        "part", F.col("place.part").cast("int")
    )
    slot = (
        F.col("place.first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy(*key_cols))
        - 1
    )
    row = (
        F.col("row")
        .withField("shard", F.col("place.shard").cast("int"))
        .withField("slot", F.col("slot"))
    )
    return (
        assigned_df.repartitionById(len(part_starts), "part")
        .withColumn("slot", slot)
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new directory as ``shard=N``, one file per partition, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _find_ranges(
    weights: DataFrame,
    key_cols: Sequence[str],
    num_shards: int,
    tolerance: float,
    part_bytes: int,
) -> _KeyRanges:
    ranges = _compute_range_stats(
        weights, key_cols, _encode_sort_keys([np.empty(0, np.int64)] * len(key_cols))
    )
    shard_bytes = max(ranges.bytes.sum(), 1) / num_shards
    for attempt in itertools.count():
        edges = lengths_to_offsets(ranges.bytes) / shard_bytes
        crosses_boundary = np.ceil(edges[1:]) - np.floor(edges[:-1]) > 1
        oversized = (ranges.bytes > part_bytes) | (
            crosses_boundary & (ranges.bytes > tolerance * shard_bytes)
        )
        oversized &= ranges.keys > 1
        if not oversized.any():
            return ranges
        fanout = np.maximum(
            2 * ranges.bytes / min(shard_bytes, part_bytes), _MIN_SUBRANGES
        )
        new_splitters = _subdivide(
            weights,
            key_cols,
            ranges.splitters,
            np.where(oversized, ranges.bytes / fanout, np.inf),
            attempt,
        )
        ranges = _compute_range_stats(
            weights, key_cols, np.union1d(ranges.splitters, new_splitters)
        )


def _subdivide(
    weights: DataFrame,
    key_cols: Sequence[str],
    splitters: np.ndarray,
    target_bytes: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Return splitters that divide each range into subranges of about ``target_bytes`` and isolate any larger key."""
    share = (
        F.col("bytes")
        / _lookup_range_values(
            weights.sparkSession, key_cols, splitters, piece_bytes=target_bytes
        )["piece_bytes"]
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)
    sample = (
        weights.select(*key_cols, share.alias("share"))
        .filter(draw < F.col("share") * _SAMPLES_PER_SUBRANGE)
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in key_cols])
    # Weight each key by its inverse sampling probability to account for the bytes of unsampled keys.
    shares = np.maximum(sample["share"].to_numpy(), 1 / _SAMPLES_PER_SUBRANGE)
    at_quantile = np.diff(np.floor(np.cumsum(shares)), prepend=0) > 0
    keys = [sample[name].to_numpy() for name in key_cols]
    return np.concatenate(
        [
            _encode_sort_keys(keys)[at_quantile],
            _encode_sort_keys(keys, _AFTER)[shares >= 1],
        ]
    )


def _compute_range_stats(
    weights: DataFrame, key_cols: Sequence[str], splitters: np.ndarray
) -> _KeyRanges:
    range_id = _lookup_range_values(
        weights.sparkSession, key_cols, splitters, number=np.arange(len(splitters) + 1)
    )["number"]
    totals = (
        weights.groupBy(range_id.alias("number"))
        .agg(F.sum("bytes"), F.sum("rows"), F.count("*"))
        .toArrow()
    )
    stats = np.zeros((3, len(splitters) + 1), np.int64)
    stats[:, totals["number"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return _KeyRanges(splitters, *stats)


def _lookup_range_values(
    spark: SparkSession,
    key_cols: Sequence[str],
    splitters: np.ndarray,
    **range_values: np.ndarray,
) -> Column:
    """Find the range containing each row's key by binary search, and return that range's values as a struct."""
    lookup_table = spark.sparkContext.broadcast((splitters, range_values))

    def search(*keys: pa.Array) -> pa.Array:
        boundaries, values = lookup_table.value
        range_ids = np.searchsorted(
            boundaries, _encode_sort_keys([key.to_numpy() for key in keys]), "right"
        )
        return pa.StructArray.from_arrays(
            [column[range_ids] for column in values.values()], list(values)
        )

    fields = (
        f"{name}: {'double' if values.dtype.kind == 'f' else 'bigint'}"
        for name, values in range_values.items()
    )
    return apply_arrow(search, f"struct<{', '.join(fields)}>", *key_cols)


def _encode_sort_keys(keys: Sequence[np.ndarray], side: int = _BEFORE) -> np.ndarray:
    """Encode tuples of signed integers as order-preserving byte strings."""
    key_bytes = (np.column_stack(keys) ^ _MIN_KEY).astype(">i8").view(np.uint8)
    encoded = np.column_stack([key_bytes, np.full(len(key_bytes), side, np.uint8)])
    return encoded.view(f"S{encoded.shape[1]}").ravel()
