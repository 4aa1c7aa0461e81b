"""Queries that run the reports on an archive's clean trips."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import Archive
from flagfall.reports import fleet, revenue, routes


def earnings_confidence(spark: SparkSession, archive_path: str) -> DataFrame:
    """Estimate the standard error of revenue per minute and flag zones statistically tied for best in their slot."""
    return revenue.earnings_confidence(
        Archive(spark, archive_path).clean_by_pickup_zone()
    )


def revenue_rollup(spark: SparkSession, archive_path: str) -> DataFrame:
    """Roll up trips and revenue by month, borough and zone, with subtotals."""
    return revenue.revenue_rollup(
        Archive(spark, archive_path).clean_by_pickup_zone(itemized=True)
    )


def daily_revenue_trend(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute daily revenue and trend metrics per borough."""
    return revenue.daily_revenue_trend(
        Archive(spark, archive_path).clean_by_pickup_zone()
    )


def zone_month_change(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compare each pickup zone's trips and revenue month over month."""
    return revenue.zone_month_change(Archive(spark, archive_path).clean())


def airport_premium(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compare revenue per minute for airport and non-airport trips."""
    return revenue.airport_premium(
        Archive(spark, archive_path).clean_by_pickup_zone(itemized=True)
    )


def payment_mix(spark: SparkSession, archive_path: str) -> DataFrame:
    """Break down trips by payment type per month and pickup zone."""
    return revenue.payment_mix(Archive(spark, archive_path).clean())


def route_matrix(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute trip volume, revenue and travel times per origin-destination pair."""
    archive = Archive(spark, archive_path)
    return routes.route_matrix(archive.clean(), archive.zones)


def route_fare_outliers(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return routes.route_fare_outliers(Archive(spark, archive_path).clean())


def congestion_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute each borough's congestion index by weekday and hour."""
    return routes.congestion_index(Archive(spark, archive_path).clean_by_pickup_zone())


def zone_net_flow(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute the hourly net inflow of cabs per zone."""
    return fleet.zone_net_flow(Archive(spark, archive_path).clean())


def trips_in_progress(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count concurrent trips per pickup borough and hour."""
    return fleet.trips_in_progress(Archive(spark, archive_path).clean_by_pickup_zone())


def wait_after_dropoff(spark: SparkSession, archive_path: str) -> DataFrame:
    """Estimate the wait between fares, which revenue per minute does not account for."""
    return fleet.wait_after_dropoff(Archive(spark, archive_path).clean())


def demand_spikes(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find hours when a zone's pickups far exceed its baseline."""
    return fleet.demand_spikes(Archive(spark, archive_path).clean())
