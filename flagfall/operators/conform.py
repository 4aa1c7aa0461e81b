"""Conform the raw string fields of a landing batch to the 19 typed trip columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.parsing import parse_double, parse_int, parse_timestamp
from flagfall.schemas import (
    DOUBLE_FIELDS,
    FLAG_FIELD,
    INT_FIELDS,
    RAW_SCHEMA,
    TIME_FIELDS,
)

# Maps each parser to the fields it casts.
FIELDS_BY_PARSER = {
    parse_int: INT_FIELDS,
    parse_double: DOUBLE_FIELDS,
    parse_timestamp: tuple(TIME_FIELDS),
}


def conform_to_raw_schema(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the 19 fields as strings. Missing fields are null; unknown ones are dropped."""
    input_columns = set(records.columns)
    fields = (
        f"CAST({name if name in input_columns else 'NULL'} AS string) AS {name}"
        for name in RAW_SCHEMA
    )
    return records.selectExpr(*keep, *fields)


def cast_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw records to the typed schema, with the ``keep`` columns first. Unparseable values become null."""
    typed_columns = [
        parser(name).alias(TIME_FIELDS.get(name, name))
        for parser, names in FIELDS_BY_PARSER.items()
        for name in names
    ]
    return conform_to_raw_schema(records, keep).select(
        *keep, *typed_columns, FLAG_FIELD
    )
