"""The ``warc`` data source for reading and writing web archives on the executors.

A scan first parses a record's WARC header and evaluates the pushed-down predicates against it. The HTTP header is read
next, and the payload only if the record matches and the schema includes that column. Paths may be on any file system
that PyArrow can access from every executor.

Spark 4.1 keeps one set of pushed predicates per ``load()``, so two filters on the same DataFrame would get each other's
rows. Pushdown is therefore opt-in: ``read_warc`` enables it and isolates the scan from downstream filters.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.functions.rows import evaluate_once
from flagfall.llm.tasks import configure_executors
from flagfall.llm.warc_records import (
    Record,
    WarcFormatError,
    encode_record,
    gzip_member,
    header_block,
    scan_records,
)
from flagfall.schemas import ddl

# Columns that map directly to a WARC header field.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "warc_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# Listed in scan order. ``headers`` holds the remaining WARC fields, keyed by lowercase name.
COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "payload": "binary",
}

FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_NAMED_FIELDS = {"content-length", *map(str.lower, HEADER_COLUMNS.values())}

_COLUMN_GETTERS: dict[str, Callable[[Record], object]] = {
    **{
        name: lambda record, key=field.lower(): record.fields.get(key)
        for name, field in HEADER_COLUMNS.items()
    },
    "content_length": lambda record: record.length,
    "headers": lambda record: [
        field for field in record.fields.items() if field[0] not in _NAMED_FIELDS
    ],
    "http_status": lambda record: record.http[0],
    "http_content_type": lambda record: record.http[1].get("content-type"),
    "payload": Record.payload,
}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_TESTS = {datasource.IsNull: operator.is_, datasource.IsNotNull: operator.is_not}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable predicate pushdown for Python data sources in the session."""
    configure_executors(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    if not spark.conf.get("flagfall.warc.registered", None):
        spark.dataSource.register(WarcDataSource)
        spark.conf.set("flagfall.warc.registered", True)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str | None = None,
) -> DataFrame:
    """Read ``columns`` of the records matching ``where`` from one archive or all archives under a directory.

    The predicate may reference the selected columns and is pushed down to the scan. An empty directory returns no
    rows. A missing path or a corrupt archive raises an error instead of returning partial results.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        ddl({name: COLUMNS[name] for name in columns})
    )
    reader.options(
        minPartitions=spark.sparkContext.defaultParallelism, pushdown=where is not None
    )
    if where is None:
        return reader.load(path)
    return (
        reader.load(path)
        .where(where)
        .select(evaluate_once(**{name: name for name in columns}))
    )


def write_warc(
    records: DataFrame, path: str, compress: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Append archives to a directory. Missing or null ``COLUMNS`` are omitted from each record."""
    register(records.sparkSession)
    records.write.format("warc").options(
        compress=compress, maxFileBytes=file_bytes
    ).mode("append").save(path)


class WarcDataSource(datasource.DataSource):
    """WARC source. Read options: pushdown, maxPartitionBytes, minPartitions. Write options: compress, maxFileBytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ddl(COLUMNS)

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        partition_bytes = int(self.options.get("maxPartitionBytes", FILE_BYTES))
        min_partitions = int(self.options.get("minPartitions", 1))
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return WarcReader(
            self.options["path"], schema, partition_bytes, min_partitions, pushdown
        )

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or write to a new folder"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("maxFileBytes", FILE_BYTES)),
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
        pushdown: bool = False,
    ):
        self.path = _absolute(path)
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.pushdown = pushdown
        self.predicates: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        if not self.pushdown:
            return filters
        supported = filter(_is_supported, filters)
        self.predicates = sorted(
            supported,
            key=lambda pred: list(COLUMNS).index(_strip_negation(pred).attribute[0]),
        )
        return [pred for pred in filters if not _is_supported(pred)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack files into partitions. Files are not splittable because a payload may itself contain an archive."""
        files = _list_archives(self.path)
        target_bytes = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        getters = [_COLUMN_GETTERS[name] for name in schema.names]
        rows, batch_bytes = [], 0
        for record in self._records(partition.value):
            if all(
                _evaluate_predicate(predicate, record) for predicate in self.predicates
            ):
                rows.append([getter(record) for getter in getters])
                batch_bytes += record.length
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def _records(self, paths: Iterable[str]) -> Iterator[Record]:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in paths:
            with filesystem.open_input_file(path) as file:
                try:
                    yield from scan_records(
                        io.BufferedReader(file, 1 << 18), file.size()
                    )
                except WarcFormatError as error:
                    raise WarcFormatError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden files and renames them on commit, so failed or retried tasks do not duplicate records."""

    def __init__(self, path: str, compress: bool, file_bytes: int):
        self.path = _absolute(path)
        self.compress = compress
        self.file_bytes = file_bytes

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        records = (_encode(row) for batch in batches for row in batch.to_pylist())
        records = map(gzip_member, records) if self.compress else records
        names = []
        for record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}")
            with filesystem.open_output_stream(
                f"{root}/.{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{root}/.{name}")


def _encode(row: Mapping[str, object]) -> bytes:
    fields = {field: row.get(name) for name, field in HEADER_COLUMNS.items()}
    block = row.get("payload") or b""
    if row.get("http_status") is not None:
        fields["Content-Type"] = "application/http; msgtype=response"
        block = (
            header_block(
                f"HTTP/1.1 {row['http_status']} ",
                {"Content-Type": row.get("http_content_type")},
            )
            + block
        )
    extra_fields = {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in _NAMED_FIELDS
    }
    return encode_record(fields | extra_fields, block)


def _absolute(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    return filesystem, fs_path.rstrip("/")


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            name.startswith((".", "_"))
            for name in file.path.removeprefix(root).split("/")
        )
    ]


def _strip_negation(predicate: datasource.Filter) -> datasource.Filter:
    return (
        _strip_negation(predicate.child)
        if isinstance(predicate, datasource.Not)
        else predicate
    )


def _is_supported(predicate: datasource.Filter) -> bool:
    leaf = _strip_negation(predicate)
    return type(leaf) in _COMPARISONS | _NULL_TESTS and leaf.attribute[0] not in (
        "headers",
        "payload",
    )


def _evaluate_predicate(predicate: datasource.Filter, record: Record) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, record)
        return None if child_result is None else not child_result
    value = _COLUMN_GETTERS[predicate.attribute[0]](record)
    if type(predicate) in _NULL_TESTS:
        return _NULL_TESTS[type(predicate)](value, None)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
