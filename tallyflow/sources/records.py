"""Batch and streaming readers for logs of keyed records, with explicit schemas.

`seq` is both the record ID and the only ordering key. `record_ts` is the producer's timestamp and
may lag. A redelivered record is an exact duplicate of the original in every column.

A compacted log is read from its latest compaction instead of the versions that compaction covers.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyflow.sources.files import VERSION_COLUMN, Folder

RECORD_SCHEMA = (
    "seq BIGINT, record_key STRING, record_value STRING, record_ts TIMESTAMP"
)
WIRE_RECORD_SCHEMA = "seq BIGINT, topic STRING, record_key BINARY, record_value BINARY, record_ts TIMESTAMP"
PAYMENT_SCHEMA = "seq BIGINT, payment_id BIGINT, customer_name STRING, amount DOUBLE, paid_at TIMESTAMP"

# Contains `before=N` directories, each a compaction of the versions below N.
COMPACTIONS_DIR = "_compactions"
# Marker for a dataset in which each version is a full snapshot that supersedes earlier ones.
REPLACED = "_replaced"


def get_log_start_version(spark: SparkSession, path: str) -> int:
    """Return the version that a new reader of the log should start from."""
    folder = Folder(spark, path)
    if folder.is_file():
        return 0
    if (folder / REPLACED).exists():
        return max(folder.numbered(VERSION_COLUMN), default=0)
    return max((folder / COMPACTIONS_DIR).numbered("before"), default=0)


def read_log(spark: SparkSession, path: str, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Read all records from a Parquet file or directory tree."""
    return _read_from_version(
        spark, spark.read.schema(schema), path, get_log_start_version(spark, path)
    )


def stream_log(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    batch_bytes: int | None = None,
    start: int | None = None,
) -> DataFrame:
    """Stream a log from its earliest file, unless resuming from a checkpoint.

    Each micro-batch reads all new files, or the oldest ones up to `batch_bytes`. A resumed query
    must pass its original `start`, so later compactions cause no skipped or duplicate records.
    """
    start = get_log_start_version(spark, path) if start is None else start
    source = Folder(spark, path)
    if source.is_file():
        # Spark only streams directories and globs, so express the file name as a glob.
        path = f"{source.path[:-1]}[{source.path[-1]}]"
    # By default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _read_from_version(spark, reader, path, start)


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).filter(F.lit(False)).drop("id").to(struct_type.toNullable())


def ensure_min_partitions(records: DataFrame) -> DataFrame:
    """Repartition a log with too few partitions before costly parsing. Large logs are unchanged."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.isStreaming or 2 * records.rdd.getNumPartitions() > parallelism:
        return records
    return records.repartition(parallelism)


def _read_from_version(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    start: int,
) -> DataFrame:
    """Read versions from `start` onward, pruned by file path, plus any preceding compaction."""
    reader = reader.option("recursiveFileLookup", True)
    if start == 0:
        return reader.parquet(path)
    version = F.regexp_extract(
        "_metadata.file_path", rf"/{VERSION_COLUMN}=(\d+)/[^/]+$", 1
    )
    records = reader.parquet(path).filter(version.try_cast("long") >= start)
    compaction = Folder(spark, f"{path}/{COMPACTIONS_DIR}/before={start}")
    return (
        reader.parquet(compaction.path).union(records)
        if compaction.exists()
        else records
    )
