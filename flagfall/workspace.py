"""Working storage that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.files import Location

_scratch_root: ContextVar[str | None] = ContextVar("interim_root", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root().name


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flagfall-", ignore_cleanup_errors=True)


def application_folder(spark: SparkSession) -> str:
    """Return the common parent of the application's scratch directories, which lets them be expired together."""
    return (
        f"{shared_root(spark).rstrip('/')}/flagfall-{spark.sparkContext.applicationId}"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path. Inside ``materialize_and_clean_up``, it is deleted when that call ends."""
    return (
        f"{_scratch_root.get() or application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, path: str | None = None, **write_options: str
) -> DataFrame:
    """Truncate lineage with a Parquet round trip, so later steps get column pruning and accurate size statistics."""
    path = path or new_scratch_folder(rows.sparkSession, "step")
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    spark = SparkSession.active()
    path = new_scratch_folder(spark, "step")
    with scratch(spark) as scratch_dir:
        token = _scratch_root.set(scratch_dir.path)
        try:
            return materialize(compute(), path)
        finally:
            _scratch_root.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which is cheaper than a table for small iterative state."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch(spark: SparkSession, parent: str | None = None) -> Iterator[Location]:
    """Create a scratch directory, hidden from readers of ``parent``, and delete it on exit."""
    name = f"_scratch-{uuid.uuid4().hex}"
    scratch_dir = (
        Location(spark, parent) / name
        if parent
        else Location(spark, new_scratch_folder(spark, "scratch"))
    )
    with scratch_dir.temporary():
        yield scratch_dir


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Lineage is kept, so partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
