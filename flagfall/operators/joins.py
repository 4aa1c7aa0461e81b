"""Join helpers that check the size of a typically small side before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import all_of
from flagfall.workspace import checkpoint

# Sized for tables with a few fixed-width columns, where this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000
_ROW_BYTES = 64

# A key is hot if its rows exceed one salt bucket. Detection samples about forty rows per bucket.
ROWS_PER_SALT_BUCKET = 10_000
_ROWS_PER_SAMPLE = 256
_MAX_HOT_KEYS = 250_000


def broadcast_if_small(side: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join within the row limit. Otherwise hint a sort-merge join and let AQE handle skew."""
    return F.broadcast(side) if row_count <= MAX_BROADCAST_ROWS else side.hint("merge")


def measured(side: DataFrame) -> DataFrame:
    """Checkpoint and count a join side, and broadcast it only if it is small."""
    side = checkpoint(side)
    return broadcast_if_small(side, side.count())


def look_up(
    rows: DataFrame,
    side: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
    side_rows: int | None = None,
) -> DataFrame:
    """Perform an inner or left join that tolerates arbitrary join key skew in ``rows``.

    A small ``side`` is broadcast. Otherwise both sides are shuffled and hot keys are salted by hashing
    ``salt_columns``, which should distinguish rows with the same key. If ``side`` is already materialized, pass an
    upper bound on its row count as ``side_rows``; otherwise it is checkpointed and counted. The result is the same.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            "a side that is copied to several slices allows only inner and left joins"
        )
    if side_rows is None:
        side = checkpoint(side)
        side_rows = side.count()
    if side_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(side), key, how)
    hot_keys = _find_hot_keys(rows, key, salt_columns)
    if hot_keys is None:
        return rows.join(side.hint("merge"), key, how)
    rows, side = (
        join_null_safe(df, F.broadcast(hot_keys), [key], "left") for df in (rows, side)
    )
    num_buckets = F.coalesce("_slices", F.lit(1))
    # Use a hash instead of a random salt so that a retried task sends each row to the same partition.
    salted = rows.withColumn(
        "_slice", F.pmod(F.xxhash64(*salt_columns), num_buckets)
    ).drop("_slices")
    replicated = side.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("_slices")
    return salted.join(replicated.hint("merge"), [key, "_slice"], how).drop("_slice")


def estimate_size_in_rows(side: DataFrame, extra_bytes: Column) -> int:
    """Estimate the equivalent row count of a side with a variable-width column, for checking the broadcast limit."""
    return side.agg(F.sum(1 + F.ceil(extra_bytes / _ROW_BYTES))).first()[0] or 0


def _find_hot_keys(
    rows: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame | None:
    """Return any hot keys with their salt bucket counts (``_slices``). Buckets grow to keep this broadcastable."""
    sampled = rows.filter(F.pmod(F.hash(*salt_columns), _ROWS_PER_SAMPLE) == 0)
    estimated_counts = sampled.groupBy(key).agg(
        (F.count("*") * _ROWS_PER_SAMPLE).alias("_rows")
    )
    candidates = checkpoint(
        estimated_counts.filter(F.col("_rows") > ROWS_PER_SALT_BUCKET)
    )
    if not (total_rows := candidates.agg(F.sum("_rows")).first()[0]):
        return None
    rows_per_bucket = max(ROWS_PER_SALT_BUCKET, total_rows / _MAX_HOT_KEYS)
    return candidates.select(
        key, F.ceil(F.col("_rows") / rows_per_bucket).alias("_slices")
    ).filter("_slices > 1")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_names = {name: f"_right_{name}" for name in keys}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(right_name))
        for name, right_name in right_names.items()
    )
    return left.join(right.withColumnsRenamed(right_names), condition, how).drop(
        *right_names.values()
    )
