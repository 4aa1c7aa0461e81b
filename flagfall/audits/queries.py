"""Entry points that run each audit against an archive."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import RECORDED_PAGE_SIZE, Archive
from flagfall.audits import (
    coverage,
    fetches,
    fields,
    landings,
    money,
    rejections,
    stored,
)
from flagfall.plans.transform import publish_silver
from flagfall.sources.warehouse import create_temp_warehouse


def trip_lineage(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each trip's stable id and source landings."""
    return landings.trip_lineage(Archive(spark, archive_path).typed())


def landing_reconciliation(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count each run's records by deduplication and validation outcome."""
    archive = Archive(spark, archive_path)
    return landings.landing_reconciliation(
        archive.typed(), archive.table("landing_runs")
    )


def silver_reconciliation(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish silver without the latest landing, then reconcile it against all landings by pickup date."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    publish_silver(archive.records(archive.run_ids()[:-1]), archive.zones, warehouse)
    return stored.silver_reconciliation(
        archive.judged(itemized=True), archive.zones, warehouse
    )


def duplicate_conflicts(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return trips whose duplicate records have conflicting values."""
    return landings.duplicate_conflicts(Archive(spark, archive_path).typed())


def page_audit(spark: SparkSession, archive_path: str) -> DataFrame:
    """Classify each recorded fetch as complete, capped, stopped early or failed."""
    return fetches.page_audit(
        Archive(spark, archive_path).table("feed_pages"), RECORDED_PAGE_SIZE
    )


def schema_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Report missing and unexpected fields in each landing."""
    return fields.schema_drift(Archive(spark, archive_path).table("bronze_lines"))


def field_profile(spark: SparkSession, archive_path: str) -> DataFrame:
    """Profile each raw field, including values that become null when cast."""
    return fields.field_profile(Archive(spark, archive_path).records())


def reject_combinations(spark: SparkSession, archive_path: str) -> DataFrame:
    """Summarize rejected trips and amounts by combination of failed rules."""
    return rejections.reject_combinations(Archive(spark, archive_path).judged())


def vendor_daily_quality(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compare each meter vendor's daily rejection rate with its rate over the previous week."""
    return rejections.vendor_daily_quality(Archive(spark, archive_path).judged())


def rule_limit_sweep(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute clean trip counts and revenue under alternative duration and speed limits."""
    return rejections.rule_limit_sweep(Archive(spark, archive_path).judged())


def fare_reconciliation(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return trips whose total differs from the sum of their charges."""
    return money.fare_reconciliation(Archive(spark, archive_path).trips())


def refund_matches(spark: SparkSession, archive_path: str) -> DataFrame:
    """Match each refund to the charge it reverses."""
    return money.refund_matches(Archive(spark, archive_path).judged())


def unmatched_zones(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return zone ids on clean trips that do not resolve to a valid borough."""
    archive = Archive(spark, archive_path)
    return coverage.unmatched_zones(archive.clean(), archive.zones)


def month_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Measure month-over-month distribution drift per field."""
    return coverage.month_drift(Archive(spark, archive_path).clean())
