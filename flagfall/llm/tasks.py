"""Run Python functions on executors over Arrow batches of bounded byte size."""

import io
import itertools
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.sources.files import Location
from flagfall.workspace import application_folder

# Intermediate arrays are tens of times larger than the input text. This batch size preserves CPU cache locality.
BATCH_BYTES = 1 << 19

# Lower Spark's 64 MB default: several copies of a batch are held in the executor and in each of its Python workers.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_configured_applications: set[str] = set()


def configure_executors(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and make Flagfall importable on executors.

    If Flagfall was submitted as an archive, Spark has already distributed it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _configured_applications or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Replacement executors also fetch this archive, so it must outlive every operator's intermediate tables.
    archive_location = Location(
        spark, f"{application_folder(spark)}/code-{uuid.uuid4().hex}.zip"
    )
    archive_location.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_location.uri())
    _configured_applications.add(sc.applicationId)


def _slices(values: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``batch_bytes`` each. An oversized value is never split."""
    batch_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // batch_bytes
    )
    boundaries = np.flatnonzero(np.diff(batch_ids)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(values)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with about ``batch_bytes`` of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice] for row_slice in _slices(batch["text"], batch_bytes)
            )


def apply_arrow(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF with the SQL type ``return_type``."""
    configure_executors(SparkSession.active())

    def evaluate(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(evaluate, return_type)(*columns)


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Like ``apply_arrow``, but pass one string or binary column to ``func`` in batches of about ``batch_bytes``."""

    def apply_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in _slices(values, batch_bytes)]
        )

    return apply_arrow(apply_in_batches, return_type, column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition to new rows. ``func`` yields the output columns in schema order, as arrays or lists."""
    configure_executors(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), schema=schema)
            for columns in func(batches)
            if len(columns[0])
        )
        # Python workers are reused, and would otherwise retain memory that the executor needs for other stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(evaluate, schema_ddl)
