"""Versioned Parquet outputs with atomic, idempotent writes.

Each write goes to a hidden staging directory and is committed by renaming it to its version path.
An existing version is never rewritten, so a stream that uses batch IDs as versions is exactly-once.
This requires a single writer per output and atomic directory renames, as provided by HDFS and
object stores with a hierarchical namespace. Data is never overwritten or deleted.

Spark does not ship with a table format, so these three classes provide the features the jobs need.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.sources.files import VERSION_COLUMN, Folder
from tallyflow.sources.records import (
    COMPACTIONS_DIR,
    REPLACED,
    get_log_start_version,
    empty_df,
    stream_log,
)
from tallyflow.sources.scratch import materialize

DELETED_COLUMN = "is_deleted"
_RECEIPT_PATH = "_receipt/ids"

# Compaction fan-in: a keyed table merges once this many directories span equally many versions.
MERGE_WIDTH = 8
# Maximum number of lookup keys to broadcast, as 8-byte hashes.
BROADCAST_KEYS = 2_000_000


class _VersionedDataset:
    """A dataset with a fixed schema, stored in directories `version=0`, `version=1`, ..."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.folder.numbered(VERSION_COLUMN), default=-1) + 1

    def version_path(self, version: int) -> str:
        return f"{self.folder.path}/{VERSION_COLUMN}={version}"

    def _commit(
        self,
        rows: DataFrame,
        version: int | None,
        partition_by: Sequence[str] = (),
        receipt: DataFrame | None = None,
    ) -> bool:
        version = self.next_version() if version is None else version
        target = Folder(self.folder.spark, self.version_path(version))
        return self._write_once(rows, target, partition_by, receipt)

    def _write_once(
        self,
        rows: DataFrame,
        target: Folder,
        partition_by: Sequence[str] = (),
        receipt: DataFrame | None = None,
    ) -> bool:
        if target.exists():
            return False
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        self._conform(rows).write.partitionBy(*partition_by).parquet(staging_dir.path)
        if receipt is not None:
            receipt.write.parquet(f"{staging_dir.path}/{_RECEIPT_PATH}")
        staging_dir.rename_to(target)
        return True

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the schema's columns. `to` alone would fill missing ones with nulls."""
        return rows.select(*self.schema.names).to(self.schema)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        return self._scan_paths([self.version_path(version) for version in versions])

    def _scan_paths(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(VERSION_COLUMN, "long")
        if not paths:
            return empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*schema.names)


class Log(_VersionedDataset):
    """An append-only log whose directory can be read by any Parquet reader."""

    def append(self, records: DataFrame, version: int | None = None) -> bool:
        """Append records atomically. Return False if the version already exists."""
        return self._commit(records, version)

    def append_missing(self, records: DataFrame, id_column: str) -> None:
        """Append the records whose ID is not already in the log."""
        existing = self.read().select(id_column)
        self.append(
            anti_join_by_id(records, existing, id_column)
            if self.next_version()
            else records
        )

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the log with `compact_fn`. New readers see its output in place of older records.

        This is safe to run concurrently with the log's writer. Existing readers are unaffected,
        and an interrupted compaction has no effect.
        """
        spark = self.folder.spark
        compactions_dir = self.folder / COMPACTIONS_DIR
        start = get_log_start_version(spark, self.folder.path)
        end = self.next_version()
        if start == end:
            return
        records = (
            self.read()
            .filter(F.col(VERSION_COLUMN).between(start, end - 1))
            .drop(VERSION_COLUMN)
        )
        if start:
            compacted = spark.read.schema(self.schema).parquet(
                f"{compactions_dir.path}/before={start}"
            )
            records = records.union(compacted)
        compactions_dir.create()
        self._write_once(compact_fn(records), compactions_dir / f"before={end}")

    def read(self) -> DataFrame:
        """Read all records ever appended, each with the `version` it was written in."""
        return self._scan_paths([self.folder.path] if self.folder.exists() else [])

    def read_latest(self, *keys: str) -> DataFrame:
        """Read the latest record for each key. Assumes keys are unique within a version."""
        return _latest_by_key(self.read(), keys)

    def read_version(self, version: int) -> DataFrame:
        """Read the records of a single version."""
        return self._scan([version]).drop(VERSION_COLUMN)

    def stream(self, start: int | None = None) -> DataFrame:
        """Read the log as a stream, which can be started before the first write."""
        self.folder.create()
        return stream_log(
            self.folder.spark, self.folder.path, self.schema.toDDL(), start=start
        )


class Table(_VersionedDataset):
    """A table in which each version is a full snapshot. The highest version is current."""

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Replace the table's contents with `rows`. Return False if the version already exists."""
        (self.folder / REPLACED).create()
        return self._commit(rows, version, partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before`."""
        version = (self.next_version() if before is None else before) - 1
        return self._scan([version] if version >= 0 else []).drop(VERSION_COLUMN)


class KeyedTable(_VersionedDataset):
    """A merge-on-read table with one row per key, updated by upserts in consecutive versions.

    Each version stores only its changes. Compaction is tiered: every 8th version also merges the
    previous 7, every 64th the previous 63, and so on. Rewrites per row and directories scanned per
    read are therefore logarithmic in the number of versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.columns = list(self.schema.names)
        self.schema = StructType(list(self.schema.toNullable())).add(
            DELETED_COLUMN, "boolean"
        )

    def upsert(
        self, changes: DataFrame, version: int, receipt: DataFrame | None = None
    ) -> bool:
        """Upsert `changes`, one row per key. Return False if the version already exists.

        Rows where `is_deleted` is true are tombstones that delete their key. `receipt` holds the
        `seq` values of the source records and is committed atomically with the changes.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        min_version = version - _version_span(version) + 1
        if versions_to_merge := [
            v for v in _live_versions(before=version) if v >= min_version
        ]:
            incoming = self._conform(changes).withColumn(VERSION_COLUMN, F.lit(version))
            changes = _latest_by_key(
                self._scan(versions_to_merge).unionByName(incoming), self.keys
            )
        if min_version == 0:
            changes = changes.filter(~F.col(DELETED_COLUMN))
        return self._commit(changes, version, receipt=receipt)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before`."""
        versions = list(
            _live_versions(self.next_version() if before is None else before)
        )
        return self._current(self._scan(versions), versions)

    def lookup(
        self, keys_df: DataFrame, before: int, at_most: int | None = None
    ) -> DataFrame:
        """Look up `keys_df` in the snapshot preceding version `before`, using `semi_join`."""
        versions = list(_live_versions(before))
        rows = self._scan(versions)
        return self._current(
            semi_join(rows, keys_df, at_most) if versions else rows, versions
        )

    def written_keys(self, before: int) -> DataFrame:
        """Scan keys written `before` a version without a shuffle. They may repeat or be deleted."""
        return self._scan(list(_live_versions(before))).select(*self.keys)

    def has_receipt(self, version: int) -> bool:
        return (self.folder / f"{VERSION_COLUMN}={version}/{_RECEIPT_PATH}").exists()

    def receipts(self) -> DataFrame:
        """Return the `seq` of every record marked as applied by an upsert's `receipt`."""
        spark = self.folder.spark
        versions = filter(self.has_receipt, self.folder.numbered(VERSION_COLUMN))
        if paths := [
            f"{self.version_path(version)}/{_RECEIPT_PATH}" for version in versions
        ]:
            return spark.read.schema("seq BIGINT").parquet(*paths)
        return empty_df(spark, "seq BIGINT")

    def _current(self, rows: DataFrame, versions: Sequence[int]) -> DataFrame:
        latest = _latest_by_key(rows, self.keys) if len(versions) > 1 else rows
        return latest.filter(~F.col(DELETED_COLUMN)).select(*self.columns)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows, partition_by=partition_by)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by `write_table`."""
    versions = Folder(spark, path).numbered(VERSION_COLUMN)
    if not versions:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(f"{path}/{VERSION_COLUMN}={versions[-1]}")


def semi_join(
    rows: DataFrame, keys_df: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Left semi join `rows` to `keys_df` on all columns of `keys_df`.

    If there are few distinct keys, their hashes are broadcast to avoid shuffling `rows`. Hash
    collisions can then cause false positives. Passing `at_most`, an upper bound on the number of
    keys, can avoid counting them.
    """
    if at_most is None or at_most > BROADCAST_KEYS:
        keys_df = materialize(keys_df.distinct())
        at_most = keys_df.count()
    if at_most > BROADCAST_KEYS:
        return rows.join(keys_df, keys_df.columns, "left_semi").select(*rows.columns)
    key_hash = F.xxhash64(*keys_df.columns)
    hashes = F.broadcast(keys_df.select(key_hash.alias("_hash")))
    return rows.join(hashes, key_hash == F.col("_hash"), "left_semi")


def anti_join_by_id(
    records: DataFrame,
    existing: DataFrame,
    id_column: str,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return the records whose ID is not in `existing`.

    `existing` is filtered to the ID range of `records`, so Parquet skips files from earlier loads.
    `ids` optionally supplies the same IDs as `records` from a source that is cheaper to read.
    """
    id_range = (
        (records if ids is None else ids)
        .agg(F.min(id_column), F.max(id_column))
        .first()
    )
    return records.join(
        existing.filter(F.col(id_column).between(*id_range)), id_column, "left_anti"
    )


def _latest_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key."""
    values = F.struct(
        *(name for name in rows.columns if name not in (*keys, VERSION_COLUMN))
    )
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(values, VERSION_COLUMN).alias("_row"))
        .select(*keys, "_row.*")
    )


def _version_span(version: int) -> int:
    """Return how many keyed table versions this version's directory covers, including itself."""
    span = 1
    while (version + 1) % (span * MERGE_WIDTH) == 0:
        span *= MERGE_WIDTH
    return span


def _live_versions(before: int) -> Iterator[int]:
    """Yield the versions whose directories cover all versions below `before`, newest first."""
    version = before - 1
    while version >= 0:
        yield version
        version -= _version_span(version)
