"""Applications that forward raw records without parsing their payloads."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.instants import utc_date
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.sources.broker import Topic
from tallyflow.sources.files import Folder
from tallyflow.sources.outputs import Log
from tallyflow.sources.records import RECORD_SCHEMA, empty_df
from tallyflow.streaming.application import Application, Locations, Stage, write_batches


def archiver(
    spark: SparkSession,
    inputs: Mapping[str, str | Topic],
    output: str,
    checkpoint: str,
    batch_bytes: int | None = None,
) -> Application:
    """Archive the named `inputs`, including duplicates, partitioned by log name and UTC date."""
    at = Locations(None, output, checkpoint, batch_bytes=batch_bytes)
    streams = (
        replace(at, input=source)
        .stream(spark, name=name)
        .withColumn("log_name", F.lit(name))
        for name, source in sorted(inputs.items())
    )
    records = reduce(DataFrame.unionByName, streams)
    archive_df = records.withColumn("log_day", utc_date(F.unix_millis("record_ts")))
    writer = archive_df.writeStream.format("parquet").partitionBy("log_name", "log_day")
    return Application(
        spark, "archive", at, {"records": Stage(writer.option("path", output))}
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the records committed by `archiver`. Filters on log name and day prune partitions."""
    schema = f"{RECORD_SCHEMA}, log_name STRING, log_day DATE"
    if not Folder(spark, output).exists():
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(output)


def first_delivery_log(spark: SparkSession, at: Locations) -> Log:
    """Return the output log of `deduplicator`."""
    return at.log(spark, RECORD_SCHEMA)


def deduplicator(spark: SparkSession, at: Locations) -> Application:
    """Append each record's first delivery, no matter how late it or its duplicates arrive."""
    log = first_delivery_log(spark, at)
    deduplicated_df = deduplicate_records(at.stream(spark))
    stage = write_batches(deduplicated_df, partial(at.publish, log))
    return Application(spark, "dedupe", at, {"records": stage})
