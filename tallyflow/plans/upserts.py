"""Plans that read the `color_updates` upsert log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import upserts
from tallyflow.plans.common import EARLIER_STATE, in_any_order, load, build_and_run
from tallyflow.sources.outputs import write_table
from tallyflow.sources.records import read_log
from tallyflow.sources.scratch import create_scratch_folder
from tallyflow.streaming import upserts as live


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each key, excluding deleted keys."""
    return upserts.latest_by_key(load(spark, data_dir, "color_updates"))


def regroup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys by current color, including colors whose count has dropped to zero."""
    return upserts.count_keys_by_value(load(spark, data_dir, "color_updates")).toDF(
        "color", "n"
    )


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted log of the latest record per key, retaining the last day's tombstones."""
    compacted_df = upserts.compact_log(load(spark, data_dir, "color_updates"))
    output = create_scratch_folder(spark, "compacted")
    write_table(compacted_df, output)
    record_ms = F.unix_millis("record_ts").alias("record_ms")
    return read_log(spark, output).select(
        "record_key", "seq", "record_value", record_ms
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each key's value history with `seq` validity ranges (SCD Type 2)."""
    history = upserts.table_history(load(spark, data_dir, "color_updates"))
    return write_table(history, create_scratch_folder(spark, "history"))


def table_diff(
    spark: SparkSession, data_dir: str, since: datetime = EARLIER_STATE
) -> DataFrame:
    """Return the net inserts, updates and deletes since a point in time."""
    return upserts.table_diff(load(spark, data_dir, "color_updates"), since)


def latest_by_key_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log's upserts into a materialized table and read it back."""
    locations = build_and_run(
        spark, live.table_mirror, in_any_order(spark, data_dir, "color_updates")
    )
    return live.mirrored_table(spark, locations).read()


def regroup_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the latest published key count for each color."""
    locations = build_and_run(
        spark, live.group_counter, in_any_order(spark, data_dir, "color_updates")
    )
    return live.published_group_counts(spark, locations, "color").select("color", "n")
