"""Profiling and schema drift detection for raw fields, before conforming and casting mask any issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.conform import FIELDS_BY_PARSER
from flagfall.operators.documents import with_parsed_json
from flagfall.schemas import RAW_SCHEMA
from flagfall.session import create_local_df
from flagfall.workspace import checkpoint

# Matches a JSON string. Group 1 captures everything after the opening quote.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

# Prefix added to every string before parsing. No other JSON value starts with it.
_STRING_PLACEHOLDER = "s"


def field_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each raw field: null, unparseable and distinct counts, maximum length and most frequent value.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    schema = {"field_name": "string", "text": "string", "rows": "int"}
    zero_counts_df = create_local_df(
        raw_df.sparkSession, [(name, None, 0) for name in RAW_SCHEMA], schema
    )
    values_df = raw_df.unpivot([], list(RAW_SCHEMA), "field_name", "text")
    value_counts_df = (
        values_df.groupBy("field_name", "text")
        .agg(F.count("*").alias("rows"))
        .union(zero_counts_df)
    )

    text, row_count = F.col("text"), F.col("rows")
    is_unparseable = F.lit(False)
    for parser, field_names in FIELDS_BY_PARSER.items():
        is_unparseable |= (
            F.col("field_name").isin(*field_names) & parser("text").isNull()
        )
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct((-row_count).alias("minus_rows"), text))
    )
    return value_counts_df.groupBy("field_name").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(F.when(text.isNull(), row_count)).alias("null_rows"),
        F.sum(F.when(text.isNotNull() & is_unparseable, row_count).otherwise(0)).alias(
            "unreadable_rows"
        ),
        F.count(text).alias("distinct_texts"),
        F.max(F.length(text)).alias("max_length"),
        most_frequent["text"].alias("top_text"),
        F.coalesce(-most_frequent["minus_rows"], F.lit(0)).alias("top_rows"),
    )


def schema_drift(lines_df: DataFrame) -> DataFrame:
    """For each landing and top-level JSON key, count the objects that contain it and those with a non-string value.

    ``status`` is ``expected``, ``missing`` (one of the 19 raw fields never appears in the landing), or ``unknown``.
    """
    key_counts_df = checkpoint(_member_counts(lines_df))
    landings_df = key_counts_df.filter(F.isnull("field_name")).select(
        "run_id", F.col("present_lines").alias("object_lines")
    )
    expected_df = landings_df.select(
        "run_id", F.explode(F.lit(list(RAW_SCHEMA))).alias("field_name")
    )
    status = (
        F.when(~F.col("field_name").isin(*RAW_SCHEMA), "unknown")
        .when(F.col("present_lines") == 0, "missing")
        .otherwise("expected")
    )
    return (
        key_counts_df.dropna(subset="field_name")
        .join(expected_df, ["run_id", "field_name"], "full")
        .fillna(0, ["present_lines", "non_string_lines"])
        .join(landings_df, "run_id")
        .select(
            "run_id",
            "field_name",
            status.alias("status"),
            "object_lines",
            "present_lines",
            "non_string_lines",
        )
    )


def _member_counts(lines_df: DataFrame) -> DataFrame:
    """Count lines per landing and JSON key. The row with a null ``field_name`` holds the landing's object count."""
    # Spark parses 2 and "2" to the same string, so prefix JSON strings before parsing to tell them apart.
    prefixed_json = F.regexp_replace(
        "line_text", _JSON_STRING, f'"{_STRING_PLACEHOLDER}$1'
    )
    parsed_df = with_parsed_json(
        lines_df, "members", prefixed_json, "map<string,string>"
    )

    # Most lines share a few layouts, so aggregate by layout before exploding the keys.
    non_string_flags = F.transform(
        F.map_values("members"), lambda value: ~value.startswith(_STRING_PLACEHOLDER)
    )
    layouts_df = parsed_df.groupBy(
        "run_id",
        F.reverse(F.map_keys("members")).alias("names"),
        F.reverse(non_string_flags).alias("is_other"),
    ).count()
    null_key_array = F.array(F.lit(None).cast("string"))
    keys_df = layouts_df.withColumn(
        "name", F.explode_outer(F.array_union("names", null_key_array))
    )
    last_value_is_non_string = F.get(
        "is_other", (F.array_position("names", F.col("name")) - 1).cast("int")
    )
    return keys_df.groupBy(
        "run_id",
        F.substr("name", F.lit(len(_STRING_PLACEHOLDER) + 1)).alias("field_name"),
    ).agg(
        F.sum(F.when(F.isnotnull("names"), F.col("count")).otherwise(0)).alias(
            "present_lines"
        ),
        F.sum(F.when(last_value_is_non_string, F.col("count")).otherwise(0)).alias(
            "non_string_lines"
        ),
    )
