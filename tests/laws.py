"""Checks for queries that no single SQL statement can verify, using brute force, error bounds or held-out accuracy.

Each check is named after its query and takes that query's result rows and a DuckDB connection to the same archive.
"""

import bisect
import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from flagfall.crosscheck import statement
from flagfall.schemas import CHARGE_COLUMNS, ROUTE_KEY, TRIP_KEY, TYPED_SCHEMA
from tests.compare import assert_same_rows, collect_dicts

TEST_FROM = dt.date(2023, 3, 1)

# With fewer training rows than this, accuracy checks are skipped and a model only has to produce valid values.
MIN_TRAINING_ROWS = 10_000


def query_rows(db, name: str, where: str = "true", **substitutions: str) -> list[dict]:
    return collect_dicts(db.sql(statement(name, **substitutions)).filter(where))


def project(row: dict, columns) -> tuple:
    return tuple(row[column] for column in columns)


def group_by(rows, key_fn, value_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(value_fn(row))
    return groups


def assert_same_columns(
    actual: list[dict], expected: list[dict], *columns: str
) -> None:
    assert Counter(project(row, columns) for row in actual) == Counter(
        project(row, columns) for row in expected
    )


def broken_gate_rules(trip: dict) -> set[str]:
    non_negative_cols = ("fare_amount", "total_amount", "trip_distance")
    violations = {
        f"{name}_non_negative"
        for name in non_negative_cols
        if trip[name] is None or trip[name] < 0
    }
    violations |= {f"{name}_complete" for name in ROUTE_KEY if trip[name] is None}
    return violations | (
        set()
        if trip["passenger_count"] in range(1, 7)
        else {"passenger_count_in_range"}
    )


def preview_clean_trips(rows, db):
    clean_rows = {tuple(trip.values()) for trip in query_rows(db, "clean_trips")}
    preview_rows = {tuple(row.values()) for row in rows}
    assert len(preview_rows) == len(rows) == min(10, len(clean_rows))
    assert preview_rows <= clean_rows


def gated_publish(rows, db):
    expected = []
    for day, violations in group_by(
        query_rows(db, "clean_trips"), lambda t: t["pickup_date"], broken_gate_rules
    ).items():
        total = len(violations)
        failed = sum(map(bool, violations))
        failed_rules = ",".join(sorted(set().union(*violations)))
        expected.append(
            (
                day,
                total,
                failed,
                failed_rules,
                0 if failed else total,
                total if failed else 0,
            )
        )
    assert_same_rows((row.values() for row in rows), expected)


def transform_source_paths(rows, db):
    db.sql("CREATE TABLE all_lines AS FROM bronze_lines")
    ((first_run_id, run_count),) = db.sql(
        "SELECT min(run_id), count(DISTINCT run_id) FROM all_lines"
    ).fetchall()
    expected = []
    silver = {"clean_trips": {}, "quarantine_trips": {}}
    for path_type, runs_read, condition in (
        ("folder", 1, f"run_id = {first_run_id}"),
        ("glob", run_count, "true"),
    ):
        db.sql(
            f"CREATE OR REPLACE VIEW bronze_lines AS FROM all_lines WHERE {condition}"
        )
        table_stats = query_rows(db, "table_totals", records="bronze_scan")
        totals = {row["table_name"]: tuple(row.values())[1:] for row in table_stats}
        for table, partitions in silver.items():
            trips = query_rows(db, table, records="bronze_scan")
            partitions.update(
                group_by(
                    trips,
                    lambda trip: trip["pickup_date"],
                    lambda trip: trip["total_amount"] or 0,
                )
            )
            amounts = [
                amount for partition in partitions.values() for amount in partition
            ]
            totals[table] = (
                len(amounts),
                len(partitions),
                len(amounts),
                math.fsum(amounts),
            )
        expected += [
            (path_type, table, True, runs_read, *metrics)
            for table, metrics in totals.items()
        ]
    expected += [
        ("wrong", table, False, 0, *metrics) for table, metrics in totals.items()
    ]
    assert_same_rows((row.values() for row in rows), expected)


def withdraw_landing(rows, db):
    before = query_rows(db, "stored_trips")
    db.sql(
        "CREATE TABLE others AS FROM raw_trips WHERE run_id > (SELECT min(run_id) FROM raw_trips)"
    )
    db.sql("CREATE OR REPLACE VIEW raw_trips AS FROM others")
    after = {project(trip, TRIP_KEY): trip for trip in query_rows(db, "stored_trips")}
    expected = []
    for old in before:
        if new := after.get(project(old, TRIP_KEY)):
            outcome = (
                "kept"
                if project(new, TYPED_SCHEMA) == project(old, TYPED_SCHEMA)
                else "replaced"
            )
            new_state = new["table_name"], new["reject_reason"], outcome
        else:
            new_state = None, None, "removed"
        expected.append((*project(old, TRIP_KEY), old["table_name"], *new_state))
    assert_same_rows((row.values() for row in rows), expected)


def repair_gate_failures(rows, db):
    trips = query_rows(db, "clean_trips")
    expected = []
    valid_trips = (trip for trip in trips if not broken_gate_rules(trip))
    distances = group_by(
        valid_trips,
        lambda trip: project(trip, ROUTE_KEY),
        lambda trip: trip["trip_distance"],
    )
    for trip in trips:
        repaired, amounts = dict(trip), {
            name: trip[name] or 0 for name in ("total_amount", *CHARGE_COLUMNS)
        }
        total, *charges = (
            int(Decimal(str(value)).scaleb(2).to_integral(ROUND_HALF_UP))
            for value in amounts.values()
        )
        residual = (total - sum(charges)) / 100
        exactly_one_null = (trip["fare_amount"] is None) != (
            trip["total_amount"] is None
        )
        if exactly_one_null and max(map(abs, [residual, *amounts.values()])) <= 1e12:
            repaired |= (
                {"fare_amount": residual}
                if trip["fare_amount"] is None
                else {"total_amount": -residual}
            )
        if (
            "trip_distance_non_negative" in broken_gate_rules(trip)
            and project(trip, ROUTE_KEY) in distances
        ):
            repaired["trip_distance"] = statistics.median_low(
                distances[project(trip, ROUTE_KEY)]
            )
        status = (
            "held"
            if broken_gate_rules(repaired)
            else "repaired" if broken_gate_rules(trip) else "sound"
        )
        final = project(
            repaired if status == "repaired" else trip,
            ("fare_amount", "total_amount", "trip_distance"),
        )
        expected.append((*project(trip, TRIP_KEY), status, *final))
    assert_same_rows((row.values() for row in rows), expected)


def compact_partitions(rows, db):
    run_ids = group_by(
        query_rows(db, "judged_copies"),
        lambda row: row["pickup_date"],
        lambda row: row["run_id"],
    )
    actual = {row["pickup_date"]: (row["row_count"], row["landings"]) for row in rows}
    assert actual == {day: (len(ids), len(set(ids))) for day, ids in run_ids.items()}
    assert all(
        row["files_before"] >= row["landings"] and row["files_after"] == 1
        for row in rows
    )


def even_month_sample(rows, db):
    trips = query_rows(db, "judged_trips", "pickup_ts IS NOT NULL")
    sampled_keys = {project(row, (*TRIP_KEY, "pickup_date")) for row in rows}
    assert len(sampled_keys) == len(rows)
    assert sampled_keys <= {project(trip, (*TRIP_KEY, "pickup_date")) for trip in trips}
    stratum_sizes, sample_sizes = (
        Counter(row["pickup_date"] for row in dataset) for dataset in (trips, rows)
    )
    assert sample_sizes == {
        day: math.ceil(size / 10) for day, size in stratum_sizes.items()
    }
    assert all(
        row["weight"]
        == stratum_sizes[row["pickup_date"]] / sample_sizes[row["pickup_date"]]
        for row in rows
    )
    all_hours, sampled_hours = (
        Counter(row["pickup_ts"].hour for row in dataset) for dataset in (trips, rows)
    )
    for hour, count in all_hours.items():
        assert abs(
            sampled_hours[hour] / len(rows) - count / len(trips)
        ) <= 2 / math.sqrt(len(rows))


def trip_lineage(rows, db):
    deliveries = query_rows(db, "trip_deliveries")
    assert_same_columns(
        rows, deliveries, *TRIP_KEY, "run_id", "copies", "is_first", "holds_survivor"
    )
    pairs = {(row["trip_id"], project(row, TRIP_KEY)) for row in rows}
    assert (
        len(pairs)
        == len({trip_id for trip_id, _ in pairs})
        == len({key for _, key in pairs})
    )
    assert all(len(trip_id) == 64 for trip_id, _ in pairs)


def stream_dedupe_trips(rows, db):
    assert_same_columns(rows, query_rows(db, "dedupe_trips"), *TRIP_KEY)
    assert {project(row, TYPED_SCHEMA) for row in rows} <= {
        project(record, TYPED_SCHEMA) for record in query_rows(db, "typed_trips")
    }


def approx_distinct_trips(rows, db):
    records_by_period = defaultdict(list, {("all", None): []})
    for record in query_rows(db, "typed_trips", "pickup_ts IS NOT NULL"):
        day = record["pickup_ts"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            records_by_period[period].append(record)
    assert Counter((row["grain"], row["period_start"]) for row in rows) == Counter(
        records_by_period.keys()
    )
    for row in rows:
        records = records_by_period[row["grain"], row["period_start"]]
        assert row["records"] == len(records)
        for name, key in {
            "distinct_trips": TRIP_KEY,
            "distinct_routes": ROUTE_KEY,
        }.items():
            assert row[name] == pytest.approx(
                len({project(record, key) for record in records}), rel=0.05, abs=2
            )


def approx_route_durations(rows, db):
    group_cols = (*ROUTE_KEY, "pickup_hour")
    trips = query_rows(
        db, "clean_trips", "dolocationid IS NOT NULL AND duration_min > 0"
    )
    durations = group_by(
        trips, lambda trip: project(trip, group_cols), lambda trip: trip["duration_min"]
    )
    assert Counter(project(row, group_cols) for row in rows) == Counter(
        durations.keys()
    )
    for row in rows:
        values = sorted(durations[project(row, group_cols)])
        assert row["trips"] == len(values)
        for name, percentile in {"p50_min": 50, "p90_min": 90, "p99_min": 99}.items():
            low, high = _percentile_bounds(
                values, percentile, math.ceil(len(values) / 100)
            )
            assert (
                low <= row[name] <= high
                and values[bisect.bisect_left(values, row[name])] == row[name]
            )


def approx_tip_rollup(rows, db):
    tips = defaultdict(list)
    for trip in query_rows(
        db, "clean_trips", "payment_type = 1 AND tip_pct IS NOT NULL"
    ):
        for month in (trip["pickup_date"].replace(day=1), None):
            tips[trip["pu_borough"], trip["distance_band"], month].append(
                100 * trip["tip_pct"]
            )
    group_cols = ("pu_borough", "distance_band", "month_start")
    assert Counter(project(row, group_cols) for row in rows) == Counter(tips.keys())
    for row in rows:
        values = sorted(tips[project(row, group_cols)])
        assert row["trips"] == len(values)
        for name, percentile in {
            "p25_tip_pct": 25,
            "median_tip_pct": 50,
            "p90_tip_pct": 90,
        }.items():
            low, high = _percentile_bounds(
                values, percentile, math.ceil(len(values) / 50)
            )
            assert low <= row[name] <= high


def _percentile_bounds(values: list, percentile: int, rank_tolerance: int) -> tuple:
    index = math.ceil(percentile * len(values) / 100) - 1
    return (
        values[max(index - rank_tolerance, 0)],
        values[min(index + rank_tolerance, len(values) - 1)],
    )


def approx_frequent_routes(rows, db):
    counts = Counter(
        project(trip, ROUTE_KEY)
        for trip in query_rows(db, "clean_trips", "dolocationid IS NOT NULL")
    )
    total = counts.total()
    assert {project(row, ROUTE_KEY) for row in rows} >= {
        route for route, count in counts.items() if count >= 0.002 * total
    }
    for row in rows:
        assert (
            row["total_trips"] == total
            and counts[project(row, ROUTE_KEY)] >= 0.001 * total
        )
        assert (
            abs(row["estimated_trips"] - counts[project(row, ROUTE_KEY)])
            <= 0.001 * total
        )


def _flow_matrix(db, where: str) -> tuple[list[int], np.ndarray]:
    route_counts = Counter(
        project(trip, ROUTE_KEY) for trip in query_rows(db, "clean_trips", where)
    )
    zone_ids = sorted({zone for route in route_counts for zone in route})
    flows = np.zeros((len(zone_ids), len(zone_ids)), dtype=int)
    for (origin, destination), count in route_counts.items():
        flows[
            bisect.bisect_left(zone_ids, origin),
            bisect.bisect_left(zone_ids, destination),
        ] = count
    return zone_ids, flows


def zone_flow_rank(rows, db):
    zone_ids, flows = _flow_matrix(db, "dolocationid IS NOT NULL")
    transitions = np.where(flows.sum(1, keepdims=True) > 0, flows, 1)
    transitions = transitions / transitions.sum(1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(zone_ids)) - 0.85 * transitions.T, np.ones(len(zone_ids))
    )
    expected = zip(
        zone_ids,
        flows.sum(1).tolist(),
        flows.sum(0).tolist(),
        (scores / scores.sum()).tolist(),
    )
    assert_same_rows((row.values() for row in rows), expected)


def next_fares_value(rows, db):
    trips = query_rows(
        db, "clean_trips", "dolocationid IS NOT NULL AND total_amount IS NOT NULL"
    )
    trips_by_state = group_by(
        trips,
        lambda trip: (trip["pulocationid"], trip["pickup_hour"]),
        lambda trip: trip,
    )

    def get_next_state(trip: dict) -> tuple:
        return trip["dolocationid"], trip["dropoff_ts"].hour

    def compute_state_values(metric: str) -> dict:
        values = {}
        for _ in range(10):
            values = {
                state: statistics.fmean(
                    trip[metric] + values.get(get_next_state(trip), 0)
                    for trip in outgoing
                )
                for state, outgoing in trips_by_state.items()
            }
        return values

    revenue = compute_state_values("total_amount")
    minutes = compute_state_values("duration_min")
    expected = [
        (
            *state,
            len(outgoing),
            revenue[state],
            minutes[state],
            revenue[state] / minutes[state] if minutes[state] else None,
        )
        for state, outgoing in trips_by_state.items()
    ]
    assert_same_rows((row.values() for row in rows), expected)


def zone_communities(rows, db):
    zone_ids, flows = _flow_matrix(db, "dolocationid <> pulocationid")
    rows = sorted(rows, key=lambda row: row["zone_id"])
    assert [row["zone_id"] for row in rows] == zone_ids
    if not zone_ids:
        return
    weights = flows + flows.T
    degrees = weights.sum(1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    labels = np.array([row["community_id"] for row in rows])
    same_community = labels[:, None] == labels
    assert [row["trips"] for row in rows] == degrees.tolist()
    assert [row["inside_trips"] for row in rows] == (weights * same_community).sum(
        1
    ).tolist()
    assert labels.tolist() == [
        zone_ids[first_index] for first_index in same_community.argmax(1)
    ]

    borough_by_zone = {
        zone["zone_id"]: zone["borough"] for zone in query_rows(db, "zone_csv_scan")
    }
    boroughs = np.array([repr(borough_by_zone.get(zone)) for zone in zone_ids])
    assert (
        modularity_matrix[same_community].sum()
        >= modularity_matrix[boroughs[:, None] == boroughs].sum() - 1e-12
    )
    np.fill_diagonal(modularity_matrix, 0)
    community_gains = modularity_matrix @ (labels[:, None] == np.unique(labels))
    assert (
        2 * (community_gains.max(1) - (modularity_matrix * same_community).sum(1)).max()
        <= 0.001
    )


def vehicle_shift_chains(rows, db):
    trips = query_rows(db, "clean_trips")
    assert sum(row["trips"] for row in rows) == len(trips)
    assert len({row["shift_id"] for row in rows}) == len(rows)
    if len(trips) >= MIN_TRAINING_ROWS:
        assert sum(row["trips"] for row in rows if row["trips"] > 1) >= len(trips) / 2
    assert sum(row["revenue"] for row in rows) == pytest.approx(
        sum(trip["total_amount"] or 0 for trip in trips)
    )
    for row in rows:
        num_gaps = row["trips"] - 1
        assert num_gaps - 1e-6 <= row["waiting_min"] <= 60 * num_gaps + 1e-6
        assert row["ended_at"] - row["started_at"] <= dt.timedelta(
            hours=12 + 6, seconds=1
        )


def _train_test_split(db, where: str) -> tuple[list[dict], list[dict]]:
    trips = query_rows(db, "clean_trips", where)
    return [t for t in trips if t["pickup_date"] < TEST_FROM], [
        t for t in trips if t["pickup_date"] >= TEST_FROM
    ]


def _assert_beats_median(
    rows, training, label_col: str, prediction_col: str, max_relative_mae: float
) -> None:
    assert all(
        math.isfinite(row[prediction_col]) and row[prediction_col] >= 0 for row in rows
    )
    if len(training) >= MIN_TRAINING_ROWS:
        median = np.median([trip[label_col] for trip in training])
        relative_mae = sum(
            abs(row[prediction_col] - row[label_col]) for row in rows
        ) / sum(abs(median - row[label_col]) for row in rows)
        assert relative_mae <= max_relative_mae


def fare_model(rows, db):
    training, test = _train_test_split(
        db, "fare_amount > 0 AND trip_distance > 0 AND duration_min > 0"
    )
    assert_same_columns(rows, test, *TRIP_KEY, "fare_amount")
    _assert_beats_median(rows, training, "fare_amount", "predicted_fare", 0.25)


def duration_model(rows, db):
    training, test = _train_test_split(db, "trip_distance > 0 AND duration_min > 0")
    assert_same_columns(rows, test, *TRIP_KEY, "duration_min")
    assert all(row["predicted_min"] > 0 for row in rows)
    _assert_beats_median(rows, training, "duration_min", "predicted_min", 0.45)


def no_tip_model(rows, db):
    training, test = _train_test_split(
        db, "payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    assert_same_columns(
        rows,
        [trip | {"no_tip": trip["tip_amount"] == 0} for trip in test],
        *TRIP_KEY,
        "no_tip",
    )
    assert all(0 <= row["no_tip_probability"] <= 1 for row in rows)
    if len(training) >= MIN_TRAINING_ROWS:
        predictions = pd.DataFrame(rows)
        positive_ranks = predictions.no_tip_probability.rank()[predictions.no_tip]
        roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(predictions) - len(positive_ranks)
        )
        assert roc_auc >= 0.70
        assert predictions.no_tip_probability.mean() == pytest.approx(
            predictions.no_tip.mean(), abs=0.02
        )


def cash_tip_estimates(rows, db):
    training, test = _train_test_split(
        db, "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0"
    )
    cash_trips = query_rows(db, "clean_trips", "payment_type = 2 AND fare_amount > 0")
    assert_same_columns(
        rows, test + cash_trips, *TRIP_KEY, "payment_type", "tip_amount"
    )
    assert all(
        math.isfinite(row["estimated_tip"]) and row["estimated_tip"] >= 0
        for row in rows
    )
    card_rows = [row for row in rows if row["payment_type"] == 1]
    _assert_beats_median(card_rows, training, "tip_amount", "estimated_tip", 0.8)
    if len(training) >= MIN_TRAINING_ROWS:
        estimated, actual = (
            sum(row[name] for row in card_rows)
            for name in ("estimated_tip", "tip_amount")
        )
        assert estimated == pytest.approx(actual, rel=0.05)


def demand_forecast(rows, db):
    cutoff = dt.datetime(2023, 3, 18)
    pickups = [
        project(trip, ("pulocationid", "pickup_ts"))
        for trip in query_rows(db, "clean_trips")
    ]
    training = [(zone, ts) for zone, ts in pickups if ts < cutoff]
    hourly_counts = Counter(
        (zone, ts.replace(minute=0, second=0, microsecond=0)) for zone, ts in pickups
    )
    hours = [cutoff + dt.timedelta(hours=offset) for offset in range(336)]
    expected = Counter(
        (zone, hour, hourly_counts[zone, hour])
        for zone in dict(training)
        for hour in hours
    )
    assert (
        Counter(
            project(row, ("pulocationid", "hour_start", "actual_trips")) for row in rows
        )
        == expected
    )
    assert all(
        math.isfinite(row["forecast_trips"]) and row["forecast_trips"] >= 0
        for row in rows
    )
    if len(training) >= MIN_TRAINING_ROWS:
        recent_counts = Counter(
            zone for zone, ts in training if ts >= cutoff - dt.timedelta(days=28)
        )
        baseline_sse = sum(
            (recent_counts[row["pulocationid"]] / 672 - row["actual_trips"]) ** 2
            for row in rows
        )
        relative_rmse = math.sqrt(
            sum((row["forecast_trips"] - row["actual_trips"]) ** 2 for row in rows)
            / baseline_sse
        )
        assert relative_rmse <= 0.75


def zone_demand_clusters(rows, db):
    hours_by_zone = group_by(
        query_rows(db, "clean_trips"),
        lambda trip: trip["pulocationid"],
        lambda trip: trip["pickup_hour"],
    )
    rows = sorted(rows, key=lambda row: row["pulocationid"])
    eligible_zones = sorted(
        (zone, len(hours)) for zone, hours in hours_by_zone.items() if len(hours) >= 20
    )
    assert [project(row, ("pulocationid", "trips")) for row in rows] == eligible_zones
    if not eligible_zones:
        return
    profiles = np.array(
        [
            np.bincount(hours_by_zone[zone], minlength=24) / count
            for zone, count in eligible_zones
        ]
    )
    labels = np.array([row["cluster_id"] for row in rows])
    cluster_ids, first_indices, assignments = np.unique(
        labels, return_index=True, return_inverse=True
    )
    assert len(cluster_ids) == min(4, len(np.unique(profiles, axis=0)))
    assert cluster_ids.tolist() == [eligible_zones[index][0] for index in first_indices]
    centroids = np.array(
        [profiles[labels == cluster_id].mean(0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(eligible_zones)), assignments]
    assert [row["centre_distance"] for row in rows] == pytest.approx(
        assigned_distances.tolist(), abs=1e-9
    )
    assert (assigned_distances - distances.min(1)).max() <= 0.005
    if len(eligible_zones) >= 100:
        inertia_ratio = (assigned_distances**2).sum() / (
            (profiles - profiles.mean(0)) ** 2
        ).sum()
        assert inertia_ratio <= 0.75


def trip_anomaly_scores(rows, db):
    assert_same_columns(rows, query_rows(db, "clean_trips"), *TRIP_KEY)
    rows = sorted(rows, key=lambda row: row["anomaly_rank"])
    assert [row["anomaly_rank"] for row in rows] == list(range(1, len(rows) + 1))
    scores = [row["anomaly_score"] for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))
    if len(rows) >= MIN_TRAINING_ROWS:
        invalid_keys = {
            project(trip, TRIP_KEY)
            for trip in query_rows(db, "clean_trips")
            if broken_gate_rules(trip)
        }
        ranks = [
            row["anomaly_rank"]
            for row in rows
            if project(row, TRIP_KEY) in invalid_keys
        ]
        assert np.quantile(ranks, 0.9) <= 0.05 * len(rows)
