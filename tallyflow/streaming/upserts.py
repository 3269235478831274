"""Applications that consume upserts and deletes, which may be duplicated or out of order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import counts
from tallyflow.operators.upserts import last_records
from tallyflow.sources.files import VERSION_COLUMN
from tallyflow.sources.outputs import DELETED_COLUMN, KeyedTable
from tallyflow.sources.scratch import cached
from tallyflow.streaming.application import (
    Application,
    Batch,
    Locations,
    Stage,
    foreach_batch,
    run_concurrently,
    write_batches,
)

UPSERT_SCHEMA = "record_key STRING, record_value STRING, seq BIGINT"
GROUP_SIZE_SCHEMA = "record_value STRING, n BIGINT"


def mirrored_table(spark: SparkSession, at: Locations) -> KeyedTable:
    """Return the output table of `table_mirror`."""
    return KeyedTable(spark, f"{at.output}/table", UPSERT_SCHEMA, ["record_key"])


def table_mirror(spark: SparkSession, at: Locations) -> Application:
    """Keep a keyed table in sync with the input changelog.

    Spark's state store retains the highest `seq` per key, including deleted keys, so a stale
    record can neither overwrite a newer value nor undo a delete.
    """
    table = mirrored_table(spark, at)
    changes_df = last_records(at.stream(spark)).withColumn(
        DELETED_COLUMN, F.col("record_value").isNull()
    )
    return Application(
        spark, "mirror", at, {"table": write_batches(changes_df, table.upsert)}
    )


def group_counter(spark: SparkSession, at: Locations) -> Application:
    """Count keys by their current value and append changed counts as serialized records.

    The number of groups is unbounded, so net deltas are logged and aggregated in a second stage.
    """
    delta_log = at.log(spark, GROUP_SIZE_SCHEMA, "moves")
    log = at.log(spark, counts.COUNT_RECORD_SCHEMA)
    sizes_df = delta_log.stream().groupBy("record_value").agg(F.sum("n").alias("n"))
    encoded_df = counts.encode_counts(sizes_df, "record_value")
    stages = {
        "moves": track_group_membership(at.stream(spark), at, delta_log.append),
        "counts": write_batches(encoded_df, partial(at.publish, log)),
    }
    return Application(spark, "groups", at, stages)


def published_group_counts(
    spark: SparkSession, at: Locations, group_column: str
) -> DataFrame:
    """Return the latest published `n` and `value_hex` for each group, keyed by `group_column`."""
    return counts.current_counts(
        at.log(spark, counts.COUNT_RECORD_SCHEMA).read(), group_column, VERSION_COLUMN
    )


def track_group_membership(
    records: DataFrame, at: Locations, apply_deltas: Callable[[DataFrame, int], object]
) -> Stage:
    """Build a stage that tracks each key's current group and computes group size deltas.

    `apply_deltas` receives each batch's deltas and ID. There is a net delta `n` for every
    `record_value` that lost a key or appears in the batch, even if only in a stale record.
    """
    spark = records.sparkSession
    member_state = at.state(spark, "members", UPSERT_SCHEMA, "record_key")

    def process_batch(batch: Batch) -> None:
        previous_df = batch.opening(member_state).toDF(
            "record_key", "old_value", "old_seq"
        )
        updates_df = (
            last_records(batch.rows)
            .join(previous_df, "record_key", "left")
            .filter(F.col("old_seq").isNull() | (F.col("seq") > F.col("old_seq")))
        )
        stacked_deltas = F.stack(
            F.lit(2), "old_value", F.lit(-1), "record_value", F.lit(1)
        )
        zero_deltas_df = batch.rows.select("record_value", F.lit(0).alias("n"))
        deltas_df = zero_deltas_df.union(updates_df.select(stacked_deltas)).dropna()
        net_deltas_df = deltas_df.groupBy("record_value").agg(F.sum("n").alias("n"))
        with cached(updates_df):
            run_concurrently(
                spark,
                lambda: batch.update(member_state, updates_df),
                lambda: apply_deltas(net_deltas_df, batch.number),
            )

    keyed_df = records.dropna(subset="record_key").select(
        "record_key", "record_value", "seq"
    )
    return foreach_batch(
        keyed_df, process_batch, {member_state: keyed_df.select("record_key")}
    )
