"""Per-run history of the quality scorecard, which the gold table loses each time it is overwritten."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.operators.dedupe import (
    GROUPING_KEY,
    VALIDATION_COLUMNS,
    dedupe_per_landing,
    to_signed_deltas,
)
from flagfall.operators.rules import STANDARD_RULES
from flagfall.operators.scorecard import percent_failed, rule_counts
from flagfall.operators.silver import validate_partial_trips
from flagfall.sources.tables import PartitionedTable

COLUMNS = {
    "run_id": "bigint",
    "rule": "string",
    "run_date": "date",
    "rows_failed": "bigint",
    "total_rows": "bigint",
    "pct_of_total": "double",
    "failed_change": "bigint",
}


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the scorecard history table. Rewriting a run overwrites only that run's partition."""
    return PartitionedTable(spark, path, COLUMNS, partition="run_id")


def scorecard_history(typed_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return one row per run and rule, with cumulative counts up to that run and the change since the previous run.

    All runs are computed in a single pass, as a running sum of each landing's count deltas.
    """
    count_deltas = rule_counts(
        _validation_deltas(typed_df), ["run_id"], weight=F.col("sign")
    )
    rule_col = F.explode(F.lit(list(STANDARD_RULES))).alias("rule")
    timeline = count_deltas.select(
        "run_id", F.inline("by_rule"), "total_rows"
    ).unionByName(
        runs_df.select("run_id", rule_col, utc.date_of("started_at").alias("run_date")),
        allowMissingColumns=True,
    )
    rule_window = Window.partitionBy("rule").orderBy("run_id")
    running_sums = {
        name: F.coalesce(F.sum(name).over(rule_window), F.lit(0))
        for name in ("rows_failed", "total_rows")
    }
    return (
        timeline.withColumns(running_sums)
        .dropna(subset="run_date")
        .withColumn("pct_of_total", percent_failed())
        .withColumn(
            "failed_change",
            F.col("rows_failed") - F.lag("rows_failed").over(rule_window),
        )
        .select(*COLUMNS)
    )


def _validation_deltas(typed_df: DataFrame) -> DataFrame:
    """Return validated deltas for each change in a trip's surviving record: ``sign`` 1 for the new, -1 for the old."""
    earlier_landings = (
        Window.partitionBy(*GROUPING_KEY)
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = (
        dedupe_per_landing(typed_df, VALIDATION_COLUMNS)
        .withColumn("before", F.min("best").over(earlier_landings))
        .filter(F.isnull("before") | (F.col("best") < F.col("before")))
    )
    return validate_partial_trips(to_signed_deltas(changes, "best", "before", "run_id"))
