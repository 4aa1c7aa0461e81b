"""Deterministic trip deduplication: the surviving record depends on column values, not on input order.

Duplicates are sorted by their non-key columns, ascending with nulls last, and the first is kept. This happens both
map-side and after the shuffle, so each task emits only one row per trip regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.rows import explode_structs, record
from flagfall.schemas import (
    NON_KEY_COLUMNS,
    SHUFFLE_COLUMN_ORDER,
    TRIP_KEY,
    TYPED_SCHEMA,
)

# The trip key with its most selective column first, because Spark sorts fastest on the leading column.
GROUPING_KEY = ("pickup_ts", *(name for name in TRIP_KEY if name != "pickup_ts"))

# The leading non-key columns. Row-level validation rules need only these and the trip key.
VALIDATION_COLUMNS = NON_KEY_COLUMNS[: NON_KEY_COLUMNS.index("fare_amount") + 1]

_NULL_SENTINEL = "double('infinity')"


def deduplicate(
    typed: DataFrame, value_columns: Sequence[str] = NON_KEY_COLUMNS
) -> DataFrame:
    """Keep one typed record per trip key, treating null keys as equal.

    Later columns only break ties, so passing a prefix as ``value_columns`` gives the same values for those columns
    without reading or parsing the rest.
    """
    if (
        tuple(value_columns) != NON_KEY_COLUMNS[: len(value_columns)]
        or not value_columns
    ):
        raise ValueError(f"details must be the leading columns of {NON_KEY_COLUMNS}")
    dedupe_window = Window.partitionBy(*GROUPING_KEY).orderBy(
        *map(F.asc_nulls_last, value_columns)
    )
    projected = typed.select(
        *(name for name in SHUFFLE_COLUMN_ORDER if name in (*TRIP_KEY, *value_columns))
    )
    deduped = projected.withColumn("place", F.row_number().over(dedupe_window)).filter(
        "place < 2"
    )
    # Making the key depend on the window blocks predicate pushdown; each pushed filter would reparse the raw text.
    columns = {name: f"if(place < 2, {name}, NULL) AS {name}" for name in TRIP_KEY} | {
        name: name for name in value_columns
    }
    return deduped.selectExpr(
        *(columns[name] for name in TYPED_SCHEMA if name in columns)
    )


def version(value_columns: Sequence[str] = NON_KEY_COLUMNS) -> Column:
    """Pack the columns into a struct that sorts in dedupe order. Typed numbers are finite, so infinity encodes null."""
    fields = (
        (
            f"isnull({name}) AS no_{name}, {name}"
            if TYPED_SCHEMA[name] == "string"
            else f"coalesce({name}, {_NULL_SENTINEL}) AS {name}"
        )
        for name in value_columns
    )
    return F.expr(f"struct({', '.join(fields)})")


def unpack(
    version_column: str, value_columns: Sequence[str] = NON_KEY_COLUMNS
) -> list[str]:
    """Return SQL expressions that extract ``value_columns`` from the struct named by ``version_column``."""
    expressions = []
    for name in value_columns:
        value = f"{version_column}.{name}"
        if TYPED_SCHEMA[name] != "string":
            value = f"CASE WHEN {value} < {_NULL_SENTINEL} THEN CAST({value} AS {TYPED_SCHEMA[name]}) END"
        expressions.append(f"{value} AS {name}")
    return expressions


def to_signed_deltas(
    changes: DataFrame, added: Column | str, retracted: Column | str, *keep: str
) -> DataFrame:
    """Expand changes to the surviving record into signed rows for updating aggregates incrementally.

    Both versions are structs of ``VALIDATION_COLUMNS``. The ``added`` version yields a row with ``sign`` 1, and the
    ``retracted`` version, unless null, a row with ``sign`` -1.
    """
    entries = explode_structs(
        record(sign=1, copy=added), record(sign=-1, copy=retracted)
    )
    deltas = changes.select(*TRIP_KEY, *keep, entries).filter(F.isnotnull("copy"))
    return deltas.selectExpr(
        *TRIP_KEY, *keep, "sign", *unpack("copy", VALIDATION_COLUMNS)
    )


def dedupe_per_landing(
    typed: DataFrame, value_columns: Sequence[str] = NON_KEY_COLUMNS
) -> DataFrame:
    """Return the record count (``copies``) and surviving version (``best``) for each trip key and ``run_id``."""
    return typed.groupBy(*GROUPING_KEY, "run_id").agg(
        F.count("*").alias("copies"), F.min(version(value_columns)).alias("best")
    )
