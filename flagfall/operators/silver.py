"""Transformations for the clean and quarantine silver tables. Each trip key appears exactly once across the two."""

from pyspark.sql import DataFrame

from flagfall import schemas
from flagfall.operators.conform import cast_records
from flagfall.operators.dedupe import deduplicate
from flagfall.operators.features import with_features, with_key_features
from flagfall.operators.rules import STANDARD_RULES, Rules, is_clean, with_reject_reason
from flagfall.operators.zones import ZoneLookup


def validate_trips(trips: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add the derived columns and ``reject_reason`` to typed trips."""
    return with_reject_reason(with_features(trips), rules)


def validate_partial_trips(
    trips: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Validate trips that have only their key and ``VALIDATION_COLUMNS``, omitting the tip and airport features."""
    return with_reject_reason(with_key_features(trips), rules)


def validate_records(records: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Cast, deduplicate and validate raw records in a single shuffle, returning one row per trip."""
    return validate_trips(deduplicate(cast_records(records)), rules)


def repartition_by_date(judged: DataFrame) -> DataFrame:
    """Rebalance validated trips by pickup date to match the silver tables' file layout.

    Derived columns and zone names would double the shuffle size, so derived columns are recomputed after the shuffle.
    Zone names are also best added afterwards.
    """
    projected = judged.select(
        *schemas.SHUFFLE_COLUMN_ORDER, "reject_reason", "pickup_date"
    )
    return with_features(
        projected.hint("rebalance", "pickup_date").select(
            *schemas.TYPED_SCHEMA, "reject_reason", "pickup_date"
        )
    )


def clean_rows(judged: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Return the trips that pass all rules, enriched with pickup and dropoff zone names."""
    return zones.name_both_ends(judged.filter(is_clean())).select(*schemas.CLEAN_TRIPS)


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Return the trips that fail at least one rule."""
    return judged.filter(~is_clean()).select(*schemas.QUARANTINE_TRIPS)
