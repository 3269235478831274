"""Deduplication of at-least-once deliveries to one row per id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.wire import encode_long


def deduplicate_records(df: DataFrame, is_variant: Column | None = None) -> DataFrame:
    """Deduplicate on `seq`, assuming that rows with the same `seq` are identical.

    If a `seq` can have two different rows that must both be kept, `is_variant` distinguishes them.

    Select only the required columns first, since all are shuffled. Streams keep every `seq` in
    state and use no watermark, because a duplicate can arrive arbitrarily late.
    """
    if not df.isStreaming:
        return df.distinct()
    # Big-endian keys reach the state store in roughly sorted order, which speeds up writes.
    key = encode_long(F.col("seq"))
    if is_variant is not None:
        key = F.when(is_variant, F.concat(key, F.lit(b"+"))).otherwise(key)
    return (
        _deduplicate_within_batches(df.withColumn("_id", key))
        .dropDuplicates(["_id"])
        .drop("_id")
    )


def keep_first_attempts(attempts: DataFrame, id_col: str) -> DataFrame:
    """Keep the full row with the lowest `seq` per id, even if retries differ from it.

    `sends` is the id's row count. A stream emits each id once, in the micro-batch where it first
    appears, and counts only the rows in that batch.
    """
    value_cols = [name for name in attempts.columns if name != id_col]
    aggs = [
        F.min_by(F.struct(*value_cols), "seq").alias("_first"),
        F.count("*").alias("sends"),
    ]
    if attempts.isStreaming:
        # In a stream, `current_timestamp` is the micro-batch timestamp and is stable on replay.
        timestamped = attempts.withColumn("_batch", F.current_timestamp())
        is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
        first_attempts = (
            timestamped.groupBy(id_col).agg(*aggs, is_new).filter("_is_new")
        )
    else:
        first_attempts = attempts.groupBy(id_col).agg(*aggs)
    return first_attempts.select(id_col, "_first.*", "sends")


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so a repeatedly redelivered
    record would otherwise overload one task.
    """

    def drop_duplicates(batches):
        import numpy as np

        for batch in batches:
            ids = batch.column("_id").dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(ids, return_index=True)[1])

    return df.mapInArrow(drop_duplicates, df.schema)
