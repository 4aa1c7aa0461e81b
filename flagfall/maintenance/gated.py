"""Publishing with a per-date quality gate, so one failing date does not block the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import aggregate_by_date
from flagfall.functions.keys import isin_null_safe
from flagfall.operators import gate
from flagfall.session import run_concurrently
from flagfall.sources.tables import PartitionedTable
from flagfall.workspace import checkpoint, materialize, scratch


def publish_passing_dates(
    clean_df: DataFrame,
    published: PartitionedTable,
    quarantine: PartitionedTable,
    rules: gate.Demands = gate.STANDARD_DEMANDS,
) -> DataFrame:
    """Write each pickup date in full to ``published`` if it passes the quality gate, otherwise to ``quarantine``.

    Trips are first materialized in scratch storage, so the rows written are exactly the rows validated. A passing date
    is removed from ``quarantine``; a failing date keeps any previously published version. Returns each date's
    validation result, with its current row counts in both tables.
    """
    spark = clean_df.sparkSession
    with scratch(spark) as scratch_dir:
        staged_df = materialize(clean_df, (scratch_dir / "candidates").path)
        results_df = checkpoint(gate.evaluate_dates(staged_df, rules))
        passed_by_date = aggregate_by_date(results_df, F.sum("rows_failed") == 0)
        passing_dates = {day for day, passed in passed_by_date.items() if passed}
        run_concurrently(
            spark,
            [
                lambda: published.write(
                    staged_df.filter(isin_null_safe("pickup_date", passing_dates))
                ),
                lambda: quarantine.write(
                    staged_df.filter(
                        isin_null_safe(
                            "pickup_date", passed_by_date.keys() - passing_dates
                        )
                    )
                ),
            ],
        )
        quarantine.empty_partitions(passing_dates)

    for count_col, table in {
        "published_rows": published,
        "held_rows": quarantine,
    }.items():
        counts_df = (
            table.read().groupBy("pickup_date").agg(F.count("*").alias(count_col))
        )
        results_df = results_df.join(counts_df, "pickup_date", "left").fillna(
            0, [count_col]
        )
    return results_df
