"""Null-safe key comparison and hashing."""

import datetime as dt
import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.dates import Date
from flagfall.schemas import TRIP_KEY, TYPED_SCHEMA


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))


def isin_null_safe(name: str, values: Iterable[int | dt.date | Date]) -> Column:
    """Build an IN predicate over IDs or dates, which may include None. The predicate supports partition pruning."""
    values = set(values)
    # Use SQL literals: Python dates are converted through the JVM's hybrid calendar, which skips ten days in 1582.
    literals = [
        f"{value:d}" if isinstance(value, int) else f"DATE'{value}'"
        for value in sorted(values - {None})
    ]
    predicate = (
        F.expr(f"`{name}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )
    return predicate | F.col(name).isNull() if None in values else predicate


def fingerprint(columns: Sequence[str] = TRIP_KEY, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Null flags are hashed too, because Spark's hash skips nulls."""
    return F.xxhash64(
        F.lit(seed).cast("bigint"), *columns, *(F.isnull(name) for name in columns)
    )


def trip_id() -> Column:
    """Return a stable 64-character ID: the SHA-256 of the JSON-serialized trip key, with timestamps in microseconds."""
    key_cols = [
        F.unix_micros(name).alias(name) if TYPED_SCHEMA[name] == "timestamp" else name
        for name in TRIP_KEY
    ]
    return F.sha2(F.to_json(F.struct(*key_cols), {"ignoreNullFields": "false"}), 256)
