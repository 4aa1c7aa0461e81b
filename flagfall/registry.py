"""Registry of the archive queries and clean table reports that can be run by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall.audits import coverage
from flagfall.graphs import flows, shifts
from flagfall.models import anomalies, rhythms
from flagfall.reports import fleet, revenue, routes

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "plans sources operators maintenance audits reports streaming sketches graphs models".split()

CLEAN_TABLE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "earnings_confidence": revenue.earnings_confidence,
    "revenue_rollup": revenue.revenue_rollup,
    "daily_revenue_trend": revenue.daily_revenue_trend,
    "zone_month_change": revenue.zone_month_change,
    "airport_premium": revenue.airport_premium,
    "payment_mix": revenue.payment_mix,
    "route_fare_outliers": routes.route_fare_outliers,
    "congestion_index": routes.congestion_index,
    "zone_net_flow": fleet.zone_net_flow,
    "trips_in_progress": fleet.trips_in_progress,
    "wait_after_dropoff": fleet.wait_after_dropoff,
    "demand_spikes": fleet.demand_spikes,
    "month_drift": coverage.month_drift,
    "zone_flow_rank": flows.zone_flow_rank,
    "fastest_zone_paths": flows.fastest_zone_paths,
    "next_fares_value": flows.next_fares_value,
    "vehicle_shift_chains": shifts.shift_earnings,
    "zone_demand_clusters": rhythms.cluster_zones,
    "trip_anomaly_scores": anomalies.anomaly_scores,
}


def archive_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"flagfall.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
