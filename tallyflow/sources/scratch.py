"""Temporary storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import is_local
from tallyflow.sources.files import Folder

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under the shared folder named in `spark.checkpoint.dir`."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/tallyflow/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_folders.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch directories on exit. Those created outside a scope are kept."""
    scoped_paths = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            Folder(spark, path).remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage, enables column pruning in later passes, and gives the optimizer
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    path = create_scratch_folder(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyflow-"))
    return sc.getCheckpointDir()
