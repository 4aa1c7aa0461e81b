"""Revenue reports by zone, period, trip type and payment type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.totals import (
    exact_sum,
    merge_partial_sums,
    tally,
    partial_sum_to_double,
)
from flagfall.operators.earnings import GROUP, MIN_GROUP_TRIPS, SLOT
from flagfall.operators.months import beside_previous_month, pickup_month
from flagfall.operators.tipping import is_paid_by_card
from flagfall.operators.zones import UNKNOWN_BOROUGH
from flagfall.schemas import CARD, CASH, DISPUTE, NO_CHARGE
from flagfall.session import create_local_df

_PAYMENT_COLUMNS = {
    "card_trips": CARD,
    "cash_trips": CASH,
    "no_charge_trips": NO_CHARGE,
    "dispute_trips": DISPUTE,
}


def top_zones_per_slot(earnings_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the earnings table's top-ranked zones per weekday and hour, including ties, with their revenue shares."""
    cents = F.rint(F.col("total_revenue") * 100)
    return (
        earnings_df.withColumn(
            "revenue_share",
            F.try_divide(cents, F.sum(cents).over(Window.partitionBy(*SLOT))),
        )
        .filter(F.isnotnull("revenue_per_min") & (F.col("rank_in_slot") <= top_n))
        .select(
            *SLOT,
            "pu_borough",
            "pu_zone",
            "rank_in_slot",
            "trips",
            "revenue_per_min",
            "revenue_share",
        )
    )


def earnings_confidence(
    clean: DataFrame, errors: float = 2, min_trips: int = MIN_GROUP_TRIPS
) -> DataFrame:
    """Estimate the standard error of revenue per minute for each row of the earnings table.

    ``standard_error`` uses the delta method for a ratio of sums, which needs only sums of squares. ``may_be_best`` is
    true unless the zone's confidence interval (+/- ``errors`` standard errors) is entirely below another in its slot.
    """
    amount = F.coalesce("total_amount", F.lit(0.0))
    minutes = F.col("duration_min")
    trips = F.count("*")
    rate = F.try_divide(exact_sum(amount), exact_sum(minutes))
    residual_sum_sq = (
        F.sum(amount * amount)
        - 2 * rate * F.sum(amount * minutes)
        + rate * rate * F.sum(minutes * minutes)
    )
    std_error = F.try_divide(
        F.sqrt(F.greatest(residual_sum_sq, F.lit(0)) * F.try_divide(trips, trips - 1)),
        exact_sum(minutes),
    )
    lower_bound, upper_bound = (
        F.col("revenue_per_min") + sign * errors * F.col("standard_error")
        for sign in (-1, 1)
    )
    return (
        clean.filter(F.col("pu_borough") != UNKNOWN_BOROUGH)
        .groupBy(*GROUP)
        .agg(
            trips.alias("trips"),
            rate.alias("revenue_per_min"),
            std_error.alias("standard_error"),
        )
        .filter(F.col("trips") >= min_trips)
        .withColumn(
            "may_be_best",
            upper_bound >= F.max(lower_bound).over(Window.partitionBy(*SLOT)),
        )
    )


def revenue_rollup(clean: DataFrame) -> DataFrame:
    """Roll up trips and revenue by month, borough and zone. ``grain`` identifies subtotals and the grand total.

    Trips are pre-aggregated to daily totals because the rollup replicates each input row once per grain.
    """
    daily_df = clean.groupBy("pickup_date", "pu_borough", "pu_zone").agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        tally("total_amount").alias("revenue"),
        tally("tip_amount").alias("tips"),
        tally("duration_min").alias("minutes"),
    )
    # A rollup of empty input has no grand total. This placeholder ensures one and is filtered from the other grains.
    placeholder_df = create_local_df(clean.sparkSession, [(0,)], {"trips": "bigint"})
    grain = F.get(
        F.lit(["zone", "borough", "month", "all"]), F.bit_count(F.grouping_id())
    )
    revenue, tips, minutes = (
        partial_sum_to_double(merge_partial_sums(name))
        for name in ("revenue", "tips", "minutes")
    )
    measures = {
        "trips": F.sum("trips"),
        "passengers": F.coalesce(F.sum("passengers"), F.lit(0)),
        "revenue": revenue,
        "tips": tips,
        "active_days": F.count_distinct("pickup_date"),
        "revenue_per_min": F.try_divide(revenue, minutes),
    }
    rollup_cols = ("month_start", "pu_borough", "pu_zone")
    return (
        daily_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select("*", pickup_month())
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", *rollup_cols, *measures)
        .filter((F.col("trips") > 0) | (F.col("grain") == "all"))
    )


def daily_revenue_trend(clean: DataFrame) -> DataFrame:
    """Compute daily revenue per borough, with a 7-day moving average, month-to-date total and week-over-week ratio."""
    daily_df = clean.groupBy("pu_borough", "pickup_date").agg(
        F.count("*").alias("trips"), tally("total_amount").alias("day")
    )
    date_window = Window.partitionBy("pu_borough").orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy(
        "pu_borough", F.trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    revenue_7d, revenue_week_ago, month_to_date = (
        partial_sum_to_double(merge_partial_sums("day", window))
        for window in (
            date_window.rangeBetween(-6, 0),
            date_window.rangeBetween(-7, -7),
            month_window,
        )
    )
    return daily_df.select(
        "pu_borough",
        "pickup_date",
        "trips",
        partial_sum_to_double("day").alias("revenue"),
        (revenue_7d / 7).alias("mean_7d"),
        month_to_date.alias("month_to_date"),
        F.try_divide(partial_sum_to_double("day"), revenue_week_ago).alias(
            "week_ratio"
        ),
    )


def zone_month_change(clean: DataFrame) -> DataFrame:
    """Compare each pickup zone month over month, including zones with trips in only one of the two months."""
    month_window = Window.partitionBy("month_start")
    monthly_df = (
        clean.groupBy(pickup_month(), "pulocationid")
        .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
        .withColumn("rank", F.rank().over(month_window.orderBy(F.desc("trips"))))
    )
    measure_cols = ["trips", "revenue", "previous_trips", "previous_revenue"]
    return (
        beside_previous_month(
            monthly_df, ["pulocationid"], ["trips", "revenue", "rank"]
        )
        .withColumn("month_has_trips", F.count("trips").over(month_window) > 0)
        .filter("month_has_trips")
        .fillna(0, measure_cols)
        .select(
            "month_start",
            "pulocationid",
            *measure_cols,
            F.col("rank").alias("trips_rank"),
            "previous_rank",
            F.try_divide("revenue", "previous_revenue").alias("revenue_ratio"),
        )
    )


def airport_premium(clean: DataFrame, min_trips: int = MIN_GROUP_TRIPS) -> DataFrame:
    """Compute revenue per minute for airport and non-airport trips, and their ratio, by pickup borough and hour."""

    def revenue_per_minute(condition: Column) -> Column:
        return F.try_divide(
            *(
                exact_sum(F.when(condition, F.col(name)))
                for name in ("total_amount", "duration_min")
            )
        )

    is_airport = F.col("is_airport_trip")
    return (
        clean.filter(F.isnotnull("total_amount"))
        .groupBy("pu_borough", "pickup_hour")
        .agg(
            F.count_if(is_airport).alias("airport_trips"),
            F.count_if(~is_airport).alias("other_trips"),
            revenue_per_minute(is_airport).alias("airport_per_min"),
            revenue_per_minute(~is_airport).alias("other_per_min"),
        )
        .filter(F.col("airport_trips") + F.col("other_trips") >= min_trips)
        .withColumn("premium", F.try_divide("airport_per_min", "other_per_min"))
    )


def payment_mix(clean: DataFrame) -> DataFrame:
    """Count trips by payment type per month and pickup zone, with tipping table coverage and card revenue share."""
    payment_type = F.col("payment_type")
    card_revenue = exact_sum(F.when(payment_type == CARD, F.col("total_amount")))
    return clean.groupBy(pickup_month(), "pulocationid").agg(
        F.count("*").alias("trips"),
        *(
            F.count_if(payment_type == code).alias(name)
            for name, code in _PAYMENT_COLUMNS.items()
        ),
        (
            F.count("*") - F.count_if(payment_type.isin(*_PAYMENT_COLUMNS.values()))
        ).alias("other_trips"),
        (F.count_if(is_paid_by_card()) / F.count("*")).alias("tipping_coverage"),
        F.try_divide(card_revenue, exact_sum("total_amount")).alias(
            "card_revenue_share"
        ),
    )
