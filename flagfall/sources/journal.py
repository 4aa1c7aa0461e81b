"""A write-ahead journal for safely updating partitions, in a single write, with rows derived from those partitions.

Overwriting a table from itself can lose rows if the job fails midway, and moving rows between two tables takes two
writes. New files are therefore staged next to the tables, already partitioned by date, and a small plan file marks
staging as complete. The commit consists only of renames and is idempotent. A job that finds a pending plan commits it
before doing anything else. A journal's tables support only one writer at a time.

A journal deletes only files that it wrote itself in the same run. Other replaced partitions are moved to its
``retired`` folder, where they are never read and should be expired by age.
"""

import functools
import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.dates import Date
from flagfall.session import run_concurrently
from flagfall.sources.files import Location
from flagfall.sources.tables import PartitionedTable

# About 128 MB of trips in Parquet.
ROWS_PER_FILE = 4_000_000

_PLAN_FILE = "plan.json"


@dataclass(frozen=True)
class PartitionOverwrite:
    """The full replacement ``rows`` for the partitions in ``dates``. A date without rows is left empty.

    Set ``arranged`` if the rows are already partitioned to match the desired file layout.
    """

    dates: Collection[Date]
    rows: DataFrame
    arranged: bool = False


class Journal:
    """Commits changes to a set of date-partitioned tables. After recovery, either all tables are updated or none."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, PartitionedTable]
    ):
        self.spark = spark
        root = Location(spark, path)
        self.pending = root / "pending"
        self.done = root / "done"
        self.retired = root / "retired"
        self.tables = tables
        # File names written by this journal instance, keyed by the path of the partition folder it created.
        self._own_files: dict[str, set[str] | None] = {}

    def replace(
        self,
        label: str,
        overwrites: Mapping[str, PartitionOverwrite],
        adding_to: Collection[str] = (),
    ) -> None:
        """Apply one partition overwrite per table name, and mark ``label`` as committed.

        Tables named in ``adding_to`` are appended to instead of overwritten.
        """
        self._apply(label, overwrites, adding_to)

    def append(self, label: str, appends: Mapping[str, PartitionOverwrite]) -> None:
        """Like ``replace``, but append to the partitions of every table."""
        self._apply(label, appends, adding_to=appends)

    def recover(self) -> None:
        """Complete interrupted commits, and move partially staged entries to the ``retired`` folder."""
        for entry in (self.pending / name for name in self.pending.names()):
            if (entry / _PLAN_FILE).exists():
                self._finish(entry)
            entry.move_to(self.retired / entry.name / "staged")

    def has_done(self, label: str) -> bool:
        """Recover any pending commits, then return whether ``label`` has been committed."""
        self.recover()
        return (self.done / label).exists()

    def _apply(
        self,
        label: str,
        changes: Mapping[str, PartitionOverwrite],
        adding_to: Collection[str],
    ) -> None:
        changes = {name: change for name, change in changes.items() if change.dates}
        with (self.pending / uuid.uuid4().hex).temporary(keep_on_error=True) as entry:
            is_append = {name: name in adding_to for name in changes}
            actions = (
                functools.partial(
                    self._stage, entry / name, changes[name], is_append[name]
                )
                for name in changes
            )
            folders = dict(zip(changes, run_concurrently(self.spark, actions)))
            (entry / _PLAN_FILE).write_text(
                json.dumps({"label": label, "keep_old": is_append, "folders": folders})
            )
            self._finish(entry)

    def _stage(
        self, staging: Location, change: PartitionOverwrite, is_append: bool
    ) -> list[str]:
        """Stage one table's new files and return the names of the affected partition folders."""
        table = self.tables[staging.name]
        df = change.rows.select(*table.columns)
        if change.arranged:
            writer = df.write
        else:
            writer = df.hint("rebalance", table.partition).write.option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
        writer.partitionBy(table.partition).parquet(staging.path)

        target_folders = set(map(table.folder_name, change.dates))
        staged_folders = set(staging.names())
        if is_append:
            return sorted(target_folders & staged_folders)
        for name in target_folders - staged_folders:
            (staging / name).make_folder()
        return sorted(target_folders)

    def _finish(self, entry: Location) -> None:
        plan = json.loads((entry / _PLAN_FILE).read_text())
        for name, folders in plan["folders"].items():
            # Backward compatibility: plans from earlier releases have a single flag for all tables.
            is_append = (
                plan["keep_old"]
                if isinstance(plan["keep_old"], bool)
                else plan["keep_old"][name]
            )
            for folder in sorted(set(folders).intersection((entry / name).names())):
                staged = entry / name / folder
                target = self.tables[name].location / folder
                files = set(staged.names())
                own_files = self._own_files.pop(target.path, None)
                if not target.exists():
                    staged.move_to(target)
                elif is_append:
                    for file in files:
                        (staged / file).move_to(target / file)
                    files = None if own_files is None else files | own_files
                else:
                    backup = (
                        entry / "superseded"
                        if own_files == set(target.names())
                        else self.retired / entry.name
                    )
                    target.move_to(backup / name / folder)
                    staged.move_to(target)
                self._own_files[target.path] = files
        (self.done / plan["label"]).make_folder()


class JournaledTable(PartitionedTable):
    """A date-partitioned table with its own journal in a hidden subfolder."""

    @functools.cached_property
    def journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_journal", {"rows": self})

    def replace(self, label: str, overwrite: PartitionOverwrite) -> None:
        self.journal.replace(label, {"rows": overwrite})

    def append_once(self, label: str, dates: Collection[Date], df: DataFrame) -> None:
        """Append rows to the given date partitions, all or nothing, unless ``label`` is already committed."""
        if not self.journal.has_done(label):
            self.journal.append(label, {"rows": PartitionOverwrite(dates, df)})
