"""Strict JSON parsing: input must be exactly one complete value matching the schema, or the result is null."""

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rows import evaluate_once
from flagfall.schemas import FLAG_FIELD, RAW_SCHEMA, ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Generated per process and never persisted, so it cannot appear in the input.
_SENTINEL = f"m{uuid.uuid4().hex}"

# Matches a JSON member whose value is a number or may contain one.
_UNQUOTED_VALUE_PATTERN = r'"\s*+:\s*+[-0-9\[{]'

# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^-0-9"]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*+[,\]}])"
)


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: str, is_array: bool = False
) -> DataFrame:
    """Parse ``text`` into column ``name`` as a ``schema`` record, or an array of them if ``is_array``; null if invalid.

    Spark's parser stops after the first value and returns partial results on error. The text is therefore wrapped in
    an array, followed by a sentinel it cannot forge. The sentinel is the second and last element only if the text is
    exactly one value. Parsing runs in a generator so that downstream filters and projections do not reparse the text.
    """
    sentinel_value, schema = (
        ([{FLAG_FIELD: _SENTINEL}], f"array<{schema}>")
        if is_array
        else ({FLAG_FIELD: _SENTINEL}, schema)
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{json.dumps(sentinel_value)}]}}")
    )
    parsed = F.from_json(
        envelope, f"{_SENTINEL} array<{schema}>, damage string", _STRICT_JSON_OPTIONS
    )
    elements = F.col(f"_envelope.{_SENTINEL}")
    trailer = F.get(F.get(elements, 1), 0) if is_array else F.get(elements, 1)
    is_valid = (
        F.isnull("_envelope.damage")
        & (F.array_size(elements) == 2)
        & (trailer[FLAG_FIELD] == _SENTINEL)
    )
    return (
        df.select("*", evaluate_once(_envelope=parsed))
        .withColumn(name, F.when(is_valid, F.get(elements, 0)))
        .drop("_envelope")
    )


def with_raw_fields(
    df: DataFrame, name: str, text: Column, is_array: bool = False
) -> DataFrame:
    """Parse records of the 19 raw string fields using ``with_parsed_json``, preserving numeric literals verbatim.

    Spark would parse a number as a double and reformat it. In the few inputs that contain numbers, they are therefore
    quoted and prefixed with the sentinel before parsing, and the sentinel is stripped afterwards.
    """
    has_numbers = F.col("_has_numbers")
    quoted = F.when(
        has_numbers, F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    ).otherwise(text)

    def strip_sentinels(record: Column) -> Column:
        fields = (
            F.regexp_replace(record[field], f'"?{_SENTINEL}([^"]+)"?', "$1").alias(
                field
            )
            for field in RAW_SCHEMA
        )
        return F.when(record.isNotNull(), F.struct(*fields))

    flagged = df.select(
        "*", evaluate_once(_has_numbers=text.rlike(_UNQUOTED_VALUE_PATTERN))
    )
    parsed = with_parsed_json(
        flagged, "_marked", quoted, f"struct<{ddl(RAW_SCHEMA)}>", is_array
    )
    restored = (
        F.transform("_marked", strip_sentinels)
        if is_array
        else F.get(F.transform(F.array("_marked"), strip_sentinels), 0)
    )
    fields = evaluate_once(
        **{name: F.when(has_numbers, restored).otherwise(F.col("_marked"))}
    )
    return parsed.select("*", fields).drop("_has_numbers", "_marked")
