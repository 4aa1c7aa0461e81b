"""Schemas of the feed and the published tables, as ordered mappings of column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The 19 fields of a feed record, grouped by target type.
INT_FIELDS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
)
DOUBLE_FIELDS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
PICKUP_FIELD = "tpep_pickup_datetime"
TIME_FIELDS = {PICKUP_FIELD: "pickup_ts", "tpep_dropoff_datetime": "dropoff_ts"}
FLAG_FIELD = "store_and_fwd_flag"

# payment_type codes.
CARD, CASH, NO_CHARGE, DISPUTE = 1, 2, 3, 4

RAW_SCHEMA = dict.fromkeys(
    (*INT_FIELDS, *DOUBLE_FIELDS, *TIME_FIELDS, FLAG_FIELD), "string"
)
TYPED_SCHEMA = {
    **dict.fromkeys(INT_FIELDS, "int"),
    **dict.fromkeys(DOUBLE_FIELDS, "double"),
    **dict.fromkeys(TIME_FIELDS.values(), "timestamp"),
    FLAG_FIELD: "string",
}

# The feed has no trip id, so these columns form the deduplication key.
TRIP_KEY = (
    "vendorid",
    "pickup_ts",
    "dropoff_ts",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
)
TRIP_KEY_SCHEMA = {name: TYPED_SCHEMA[name] for name in TRIP_KEY}
ROUTE_KEY = ("pulocationid", "dolocationid")

# Columns that can differ between duplicates of a trip, in tie-breaking order for deduplication.
NON_KEY_COLUMNS = tuple(name for name in TYPED_SCHEMA if name not in TRIP_KEY)

# Typed column order for shuffles. Low-cardinality columns are adjacent so that they compress as one run.
_LOW_CARDINALITY_COLUMNS = (
    FLAG_FIELD,
    "mta_tax",
    "improvement_surcharge",
    "ratecodeid",
    "airport_fee",
    "tolls_amount",
)
_BILLING_COLUMNS = (
    "congestion_surcharge",
    "payment_type",
    "extra",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
SHUFFLE_COLUMN_ORDER = tuple(
    dict.fromkeys(
        (
            *_LOW_CARDINALITY_COLUMNS,
            *_BILLING_COLUMNS,
            "vendorid",
            "passenger_count",
            "trip_distance",
            *TYPED_SCHEMA,
        )
    )
)

# The amounts that should add up to total_amount.
CHARGE_COLUMNS = tuple(name for name in DOUBLE_FIELDS if name not in TRIP_KEY)

ZONE_NAMES = dict.fromkeys(("pu_borough", "pu_zone", "do_borough", "do_zone"), "string")
PICKUP_DATE = {"pickup_date": "date"}
FEATURES = {
    "duration_min": "double",
    "avg_mph": "double",
    "pickup_hour": "int",
    "day_of_week": "string",
    "distance_band": "string",
    "tip_pct": "double",
    "is_airport_trip": "boolean",
}
_VALIDATED_SCHEMA = TYPED_SCHEMA | FEATURES | {"reject_reason": "string"}

QUARANTINE_TRIPS = _VALIDATED_SCHEMA | PICKUP_DATE
CLEAN_TRIPS = (
    {"dolocationid": "int", "pulocationid": "int"}
    | _VALIDATED_SCHEMA
    | ZONE_NAMES
    | PICKUP_DATE
)
ZONE_HOUR_EARNINGS = {
    "pu_borough": "string",
    "pu_zone": "string",
    "day_of_week": "string",
    "pickup_hour": "int",
    "trips": "bigint",
    "total_revenue": "double",
    "avg_fare": "double",
    "revenue_per_min": "double",
    "avg_mph": "double",
    "rank_in_slot": "int",
}
TIPPING_BEHAVIOR = {
    "pu_borough": "string",
    "pickup_hour": "int",
    "distance_band": "string",
    "is_airport_trip": "boolean",
    "trips": "bigint",
    "avg_tip_pct": "double",
    "median_tip_pct": "double",
    "pct_no_tip": "double",
}
DQ_SCORECARD = {
    "rule": "string",
    "rows_failed": "bigint",
    "total_rows": "bigint",
    "pct_of_total": "double",
    "run_date": "date",
}


def ddl(columns: Schema) -> str:
    """Format the columns as a DDL string for readers, ``from_json`` and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
