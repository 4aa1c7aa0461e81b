"""Load taxi trips from a paginated feed into validated Parquet tables, keep them up to date, and report on them.

Each command runs as one Spark application, launched by a scheduler. It exits with status 1 if a fetch or check fails.
"""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.audits.stored import silver_reconciliation
from flagfall.maintenance import compaction
from flagfall.maintenance.merge import merge_new_landings
from flagfall.maintenance.repair import RepairedTrips
from flagfall.maintenance.replay import replay_quarantine
from flagfall.maintenance.restate import restate_zone_names
from flagfall.maintenance.withdrawal import withdraw
from flagfall.operators.earnings import MIN_GROUP_TRIPS
from flagfall.operators.gate import QualityGateError
from flagfall.operators.months import MONTHLY_ROW_CAP
from flagfall.operators.rules import RuleLimits, Rules
from flagfall.operators.silver import validate_records
from flagfall.operators.zones import DuplicateZoneError
from flagfall.plans import serve
from flagfall.plans.extract import extract_month
from flagfall.plans.monthly import MonthlyLoad, report_frame
from flagfall.plans.transform import refresh_gold, transform
from flagfall.registry import CLEAN_TABLE_REPORTS, archive_queries
from flagfall.session import build_session
from flagfall.sources.bronze import LandingZone, find_landings, read_landings
from flagfall.sources.catalog import DEFAULT_DATABASE, Database
from flagfall.sources.feed import PAGE_SIZE, Feed, HttpFeed, RecordedFeed
from flagfall.sources.journal import JournaledTable
from flagfall.sources.warehouse import Warehouse
from flagfall.sources.zone_file import read_zones
from flagfall.streaming.tables import SilverStream
from flagfall.workspace import checkpoint

log = logging.getLogger("flagfall")

Options = argparse.Namespace


class RunFailedError(RuntimeError):
    """Raised when a command completes but the run must be marked as failed."""


def _extract(spark: SparkSession, options: Options) -> None:
    """Ingest one month of the feed into its own bronze directory."""
    feed = _create_feed(spark, options.source)
    if isinstance(feed, RecordedFeed) and options.fetch_id is None:
        raise RunFailedError("a recorded feed needs the --fetch-id to play back")
    report = extract_month(
        spark,
        feed,
        options.landing,
        options.month,
        options.max_rows,
        options.page_size,
        options.fetch_id,
    )
    if report.failed:
        raise RunFailedError(f"fetch {report.fetch_id} landed nothing")
    print(
        f"fetch {report.fetch_id} landed {report.landed_rows} records{' and stopped at its cap' * report.capped}"
    )


def _transform(spark: SparkSession, options: Options) -> None:
    """Rebuild the two silver and three gold tables from all landings, a glob pattern or a single landing."""
    counts = transform(
        spark,
        options.landing,
        options.target,
        options.zones,
        options.run_date,
        _build_rules(options),
        options.min_trips,
    )
    print(f"{counts.total_rows} trips after dedupe, {counts.rejected_rows} rejected")


def _register(spark: SparkSession, options: Options) -> None:
    """Register the five tables and all their partitions in the catalog."""
    _register_database(spark, options)


def _run_quality_gate(spark: SparkSession, options: Options) -> None:
    """Run the quality gate on the clean table, and fail with a list of any violated rules."""
    serve.enforce_gate(_register_database(spark, options))
    print("quality gate passed")


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement on the published tables."""
    _write_or_show(_register_database(spark, options).sql(options.statement), options)


def _load(spark: SparkSession, options: Options) -> None:
    """Run extract, transform, register and the quality gate for each month in a range, in order."""
    feed = _create_feed(spark, options.source)
    job = MonthlyLoad(
        spark,
        feed,
        landing_path=options.landing,
        target_path=options.target,
        zone_lookup_path=options.zones,
        database_name=options.database,
        max_rows=options.max_rows,
        page_size=options.page_size,
        rules=_build_rules(options),
        fetches=feed.fetches() if isinstance(feed, RecordedFeed) else None,
    )
    reports = job.catch_up(options.first_month, options.last_month)
    report_frame(spark, reports).show(len(reports))
    if capped_months := [
        f"{report.month_start:%Y-%m}" for report in reports if report.capped_fetches
    ]:
        print(
            f"cut at the row cap: {', '.join(capped_months)}; --max-rows all lands whole months"
        )
    failed_months = [
        f"{report.month_start:%Y-%m}"
        for report in reports
        if report.failed_fetches or not report.passed
    ]
    if failed_months:
        raise RunFailedError(
            f"a fetch or the quality gate failed for {', '.join(failed_months)}"
        )


def _merge(spark: SparkSession, options: Options) -> None:
    """Incrementally merge new landings into the silver tables."""
    bronze = LandingZone(spark, options.landing)
    landings = ((run_id, bronze.read(run_id)) for run_id in bronze.run_ids())
    zones = read_zones(spark, options.zones)
    warehouse = Warehouse(spark, options.target)
    print(
        f"merged {len(merge_new_landings(landings, zones, warehouse, _build_rules(options), bronze.version))} landings"
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Stream newly landed files into the silver tables. Without --interval, stop once caught up."""
    zones = read_zones(spark, options.zones)
    warehouse = Warehouse(spark, options.target)
    job = SilverStream(spark, options.state, zones, warehouse, _build_rules(options))
    job.start(
        LandingZone(spark, options.landing).stream(), options.interval
    ).awaitTermination()


def _refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild the gold tables from silver. Run this after a merge, replay or restatement."""
    refresh_gold(
        _open_warehouse(spark, options.target),
        options.run_date,
        min_trips=options.min_trips,
    )


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile silver against a full transform of all landings, and fail with a list of any mismatched dates."""
    warehouse = _open_warehouse(spark, options.target)
    validated = validate_records(
        warehouse.admitted(_read_bronze(spark, options)), _build_rules(options)
    )
    reconciliation = silver_reconciliation(
        validated, read_zones(spark, options.zones), warehouse
    )
    mismatches = checkpoint(reconciliation.filter("missing_rows > 0 OR stale_rows > 0"))
    _write_or_show(mismatches, options)
    if not mismatches.isEmpty():
        raise RunFailedError("the silver tables differ from the landings")


def _replay(spark: SparkSession, options: Options) -> None:
    """Revalidate quarantined trips against new thresholds, and release those that now pass."""
    results = replay_quarantine(
        _open_warehouse(spark, options.target),
        read_zones(spark, options.zones),
        _build_rules(options),
    )
    _write_or_show(results.filter("released"), options)


def _restate(spark: SparkSession, options: Options) -> None:
    """Update the zone names in the clean table from a revised zone lookup file."""
    _write_or_show(
        restate_zone_names(
            _open_warehouse(spark, options.target), read_zones(spark, options.zones)
        ),
        options,
    )


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Roll back one landing from the five tables and exclude it from future runs."""
    zones = read_zones(spark, options.zones)
    warehouse = _open_warehouse(spark, options.target)
    changed = withdraw(
        _read_bronze(spark, options),
        options.run_id,
        zones,
        warehouse,
        options.run_date,
        _build_rules(options),
        options.min_trips,
    )
    print(
        f"landing {options.run_id} {'is withdrawn' if changed else 'is unknown or was withdrawn before'}"
    )


def _repair(spark: SparkSession, options: Options) -> None:
    """Repair clean trips where possible, and publish only those that pass the quality gate under "repaired"."""
    warehouse = _open_warehouse(spark, options.target)
    repaired = RepairedTrips(spark, f"{warehouse.path}/repaired")
    repaired.publish(warehouse.clean.read())
    _write_or_show(repaired.report().filter("status != 'sound'"), options)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files of a Parquet table partitioned by pickup_date."""
    column_types = dict(
        spark.read.option("mergeSchema", True).parquet(options.table).dtypes
    )
    table = JournaledTable(spark, options.table, column_types | {"pickup_date": "date"})
    print(f"compacted {len(compaction.compact(table, options.file_bytes))} partitions")


def _report(spark: SparkSession, options: Options) -> None:
    """Run a report on the published clean table."""
    _write_or_show(
        CLEAN_TABLE_REPORTS[options.report](
            _open_warehouse(spark, options.target).clean.read()
        ),
        options,
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run any job or analysis on an archive of historical inputs, writing only to scratch storage."""
    _write_or_show(archive_queries()[options.query](spark, options.archive), options)


def _create_feed(spark: SparkSession, source: str) -> Feed:
    return (
        HttpFeed(source)
        if source.startswith(("http://", "https://"))
        else RecordedFeed(spark.read.parquet(source))
    )


def _read_bronze(spark: SparkSession, options: Options) -> DataFrame:
    return read_landings(spark, find_landings(spark, options.landing))


def _build_rules(options: Options) -> Rules:
    return RuleLimits(
        options.max_minutes, options.max_mph, options.allow_missing_passengers
    ).rules()


def _open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open an existing warehouse or raise. Otherwise a mistyped path would read as empty and pass the quality gate."""
    warehouse = Warehouse(spark, path)
    if not any(table.location.exists() for table in warehouse.silver.values()):
        raise FileNotFoundError(f"no published tables at {path}")
    return warehouse


def _register_database(spark: SparkSession, options: Options) -> Database:
    return serve.register(_open_warehouse(spark, options.target), options.database)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def month(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m").date()


def row_cap(text: str) -> int | None:
    return None if text == "all" else int(text)


_MONTH_ARG_SPEC = {"type": month, "required": True, "metavar": "YYYY-MM"}
_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "the feed's URL, or the path of a Parquet table of recorded responses",
    },
    "--landing": {"required": True, "help": "the folder of the bronze landings"},
    "--target": {"required": True, "help": "the folder of the silver and gold tables"},
    "--zones": {"required": True, "help": "the zone lookup CSV"},
    "--archive": {
        "required": True,
        "help": "the folder of the archive's Parquet tables",
    },
    "--state": {
        "required": True,
        "help": "the folder in which the stream saves its progress",
    },
    "--table": {"required": True, "help": "the folder of the table"},
    "--month": _MONTH_ARG_SPEC,
    "--first-month": _MONTH_ARG_SPEC,
    "--last-month": _MONTH_ARG_SPEC,
    "--max-rows": {
        "type": row_cap,
        "default": MONTHLY_ROW_CAP,
        "help": 'records per fetch, or "all" (%(default)s)',
    },
    "--page-size": {
        "type": int,
        "default": PAGE_SIZE,
        "help": "records per page, live or as recorded (%(default)s)",
    },
    "--fetch-id": {
        "type": int,
        "help": "the landing to write or replace (the current UTC time)",
    },
    "--run-id": {
        "type": int,
        "required": True,
        "help": "the number in the landing's folder name",
    },
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "the catalog database (%(default)s)",
    },
    "--run-date": {
        "type": dt.date.fromisoformat,
        "help": "the date on the scorecard (today, UTC)",
    },
    "--min-trips": {
        "type": int,
        "default": MIN_GROUP_TRIPS,
        "help": "the smallest gold group (%(default)s)",
    },
    "--max-minutes": {
        "type": float,
        "default": RuleLimits.max_minutes,
        "help": "the longest clean trip (%(default)s)",
    },
    "--max-mph": {
        "type": float,
        "default": RuleLimits.max_mph,
        "help": "the fastest clean trip (%(default)s)",
    },
    "--allow-missing-passengers": {
        "action": "store_true",
        "help": "accept trips without a passenger count",
    },
    "--interval": {"help": 'how often to look for new files, such as "5 minutes"'},
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "the file size (%(default)s)",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of printing its first rows"
    },
    "--show": {"type": int, "default": 20, "help": "the rows to print (%(default)s)"},
    "statement": {"help": "SQL in which the five tables go by their plain names"},
    "report": {
        "choices": list(CLEAN_TABLE_REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "query": {
        "choices": list(archive_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_LIMIT_FLAGS = "--max-minutes --max-mph --allow-missing-passengers"
_PAGING_FLAGS = "--max-rows --page-size"
_OUTPUT_FLAGS = "--output --show"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str]] = {
    "extract": (_extract, f"--source --landing --month {_PAGING_FLAGS} --fetch-id"),
    "transform": (
        _transform,
        f"--landing --target --zones --run-date --min-trips {_LIMIT_FLAGS}",
    ),
    "register": (_register, "--target --database"),
    "gate": (_run_quality_gate, "--target --database"),
    "sql": (_run_sql, f"statement --target --database {_OUTPUT_FLAGS}"),
    "load": (
        _load,
        f"--source --landing --target --zones --first-month --last-month {_PAGING_FLAGS} --database {_LIMIT_FLAGS}",
    ),
    "merge": (_merge, f"--landing --target --zones {_LIMIT_FLAGS}"),
    "stream": (
        _stream,
        f"--landing --target --zones --state --interval {_LIMIT_FLAGS}",
    ),
    "refresh": (_refresh, "--target --run-date --min-trips"),
    "reconcile": (
        _reconcile,
        f"--landing --target --zones {_LIMIT_FLAGS} {_OUTPUT_FLAGS}",
    ),
    "replay": (_replay, f"--target --zones {_LIMIT_FLAGS} {_OUTPUT_FLAGS}"),
    "restate": (_restate, f"--target --zones {_OUTPUT_FLAGS}"),
    "withdraw": (
        _withdraw,
        f"--landing --target --zones --run-id --run-date --min-trips {_LIMIT_FLAGS}",
    ),
    "repair": (_repair, f"--target {_OUTPUT_FLAGS}"),
    "compact": (_compact, "--table --file-bytes"),
    "report": (_report, f"report --target {_OUTPUT_FLAGS}"),
    "query": (_query, f"query --archive {_OUTPUT_FLAGS}"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except (
        RunFailedError,
        QualityGateError,
        DuplicateZoneError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
