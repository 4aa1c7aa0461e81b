"""Generator expressions for ``select`` that explode rows or prevent re-evaluation of expensive columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(**fields: Column | str | int | None) -> Column:
    """Build a struct from the given fields. Strings are column names; other Python values become literals."""
    columns = {
        name: F.col(value) if isinstance(value, str) else F.lit(value)
        for name, value in fields.items()
    }
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def explode_structs(*structs: Column) -> Column:
    """Emit one row per struct, with its fields as columns. Unlike a union of selects, this scans the input once."""
    return F.inline(F.array(*structs))


def evaluate_once(**fields: Column) -> Column:
    """Project the named columns through a generator so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot push a filter
    below the generator that produces the column.
    """
    return explode_structs(record(**fields))
