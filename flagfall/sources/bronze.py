"""The bronze layer: raw records as JSON Lines, one folder per landing."""

import hashlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.documents import with_raw_fields
from flagfall.schemas import RAW_SCHEMA
from flagfall.session import create_local_df
from flagfall.sources.files import Location
from flagfall.workspace import scratch

# A landing folder's name is this prefix plus its run id, normally a yyyyMMddHHmmss timestamp.
FOLDER_PREFIX = "api_data_"

# Marks a fully written folder that is about to replace the landing of the same name.
_INCOMING_PREFIX = "_incoming_"

BRONZE_SCHEMA = {"run_id": "bigint"} | RAW_SCHEMA


def find_landings(spark: SparkSession, source: str) -> list[Location]:
    """Resolve a path or glob of landing folders or their parents. Raise ``FileNotFoundError`` if there are none."""
    landings = []
    for folder in Location(spark, source).matching_folders():
        child_landings = LandingZone(spark, folder.path).folders()
        landings += (
            [folder]
            if folder.name.startswith(FOLDER_PREFIX) and not child_landings
            else child_landings
        )
    if not landings:
        raise FileNotFoundError(f"no {FOLDER_PREFIX}* landing at {source}")
    return landings


def read_landings(spark: SparkSession, folders: Sequence[Location]) -> DataFrame:
    """Read the given landing folders as ``run_id`` and the 19 raw string fields.

    Blank lines are skipped. Any other line that is not a single complete JSON object yields a record with null fields,
    which the validation rules then quarantine.
    """
    if not folders:
        return create_local_df(spark, [], BRONZE_SCHEMA)
    return _records(spark.read.text([folder.path for folder in folders], lineSep="\n"))


class LandingZone:
    """The root folder of all landings. Replaced landings are retained in ``_replaced`` and should be expired by age."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def folder(self, run_id: int | str) -> Location:
        return self.root / f"{FOLDER_PREFIX}{run_id}"

    def folders(self) -> list[Location]:
        """Complete any interrupted replacements, then list the landing folders."""
        self._finish_replacements()
        return [
            self.root / name
            for name in self.root.names()
            if name.startswith(FOLDER_PREFIX)
        ]

    def run_ids(self) -> list[int]:
        """Return the run ids of the landings in ascending order."""
        suffixes = (
            folder.name.removeprefix(FOLDER_PREFIX) for folder in self.folders()
        )
        return sorted(
            int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
        )

    def version(self, run_id: int) -> str:
        """Return a hash of a landing's file names and sizes, which changes when the landing is rewritten."""
        return hashlib.sha256(
            repr(self.folder(run_id).data_files()).encode()
        ).hexdigest()[:16]

    def read(self, run_id: int | None = None) -> DataFrame:
        """Read one landing, or all of them if ``run_id`` is None. See ``read_landings``."""
        return read_landings(
            self.spark, self.folders() if run_id is None else [self.folder(run_id)]
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the landings as a stream that processes each file once."""
        reader = self.spark.readStream
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # Folders are staged and then moved into place, so new files may be older than ones already processed.
        return _records(
            reader.option("maxFileAge", "36500d").text(
                self.folder("*").path, lineSep="\n"
            )
        )

    def land_records(self, records_df: DataFrame, run_ids: Iterable[int] = ()) -> None:
        """Write records as JSON to their ``run_id`` folders, omitting null fields. See ``land_lines``."""
        json_line = F.to_json(F.struct(*RAW_SCHEMA), {"ignoreNullFields": "true"})
        self.land_lines(
            records_df.select("run_id", json_line.alias("line_text")), run_ids
        )

    def land_lines(self, lines_df: DataFrame, run_ids: Iterable[int] = ()) -> None:
        """Write each ``line_text`` to its ``run_id`` folder, overwriting only those folders.

        Any ``run_ids`` without lines become empty landings. A single job writes all folders to staging, and they are
        then renamed into place. After an interruption, each landing has either its old records or its new ones.
        """
        self._finish_replacements()
        with scratch(self.spark, self.root.path) as staging:
            output = staging / "lines"
            lines_df.select("run_id", "line_text").write.partitionBy("run_id").text(
                output.path, lineSep="\n"
            )
            written_ids = {
                int(name.removeprefix("run_id="))
                for name in output.names()
                if name.startswith("run_id=")
            }
            for run_id in sorted(written_ids.union(run_ids)):
                source, target = output / f"run_id={run_id}", self.folder(run_id)
                source.make_folder()
                source.move_to(
                    self.root / f"{_INCOMING_PREFIX}{target.name}"
                    if target.exists()
                    else target
                )
        self._finish_replacements()

    def _finish_replacements(self) -> None:
        for name in self.root.names():
            if name.startswith(_INCOMING_PREFIX):
                target = self.root / name.removeprefix(_INCOMING_PREFIX)
                if target.exists():
                    target.move_to(
                        self.root / "_replaced" / f"{uuid.uuid4().hex}-{target.name}"
                    )
                (self.root / name).move_to(target)


def _records(text_df: DataFrame) -> DataFrame:
    run_id = F.regexp_extract(
        "_metadata.file_path", rf".*/{FOLDER_PREFIX}(-?\d+)/", 1
    ).try_cast("bigint")
    lines_df = text_df.select(run_id.alias("run_id"), "value").filter(
        F.col("value").rlike(r"\S")
    )
    return with_raw_fields(lines_df, "record", F.col("value")).select(
        "run_id", "record.*"
    )
