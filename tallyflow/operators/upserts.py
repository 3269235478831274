"""Operators that interpret upsert logs as tables.

The record with the highest `seq` is the current one for its key, and a null value (tombstone)
deletes the key. Records with a null key are skipped, and duplicates do not affect the result.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.operators.ordered import KeyOrder
from tallyflow.operators.screening import first_true
from tallyflow.sources.scratch import materialize


def last_records(records: DataFrame, *extra: str) -> DataFrame:
    """Return each key's latest `record_value`, `seq` and `extra` columns, including tombstones.

    On a stream in update mode, this emits the current record for each key in the micro-batch.
    """
    latest = F.max_by(F.struct("record_value", "seq", *extra), "seq").alias("_last")
    return (
        _drop_null_keys(records)
        .groupBy("record_key")
        .agg(latest)
        .select("record_key", "_last.*")
    )


def latest_by_key(records: DataFrame) -> DataFrame:
    """Return the current `record_value` and `seq` per `record_key`, excluding deleted keys."""
    return last_records(records).filter(F.col("record_value").isNotNull())


def count_keys_by_value(records: DataFrame) -> DataFrame:
    """Return the current key count `n` for every `record_value` that any key has ever had."""
    current_values = latest_by_key(records).select("record_value", F.lit(1).alias("n"))
    all_values = (
        _drop_null_keys(records)
        .dropna(subset="record_value")
        .select("record_value", F.lit(0))
    )
    return (
        current_values.union(all_values)
        .groupBy("record_value")
        .agg(F.sum("n").alias("n"))
    )


def compact_log(
    records: DataFrame, tombstone_retention: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compact the log to the latest record per key, preserving its columns.

    Tombstones within `tombstone_retention` of the latest `record_ts` are kept for lagging readers.
    """
    record_micros = F.unix_micros("record_ts")
    cutoff = records.agg(
        F.max(record_micros)
    ).scalar() - tombstone_retention // timedelta(microseconds=1)
    is_retained = F.col("record_value").isNotNull() | (record_micros >= cutoff)
    extra = [
        name
        for name in records.columns
        if name not in ("seq", "record_key", "record_value")
    ]
    return last_records(records, *extra).filter(is_retained).select(*records.columns)


def table_history(records: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history: one row per version, valid from `from_seq` to `to_seq`.

    `to_seq` is the `seq` of the record that ends the version, or null for the current version.
    """
    updates = materialize(
        deduplicate_records(
            _drop_null_keys(records).select("seq", "record_key", "record_value")
        )
    )
    value = F.col("record_value")
    key_order = KeyOrder(updates, "record_key", "seq")
    changes = key_order.previous(before=value).filter(
        ~value.eqNullSafe(F.col("before"))
    )
    versions = (
        key_order.over(changes).following(to_seq=F.col("seq")).filter(value.isNotNull())
    )
    return versions.select(
        "record_key", F.col("seq").alias("from_seq"), "to_seq", value
    )


def table_diff(records: DataFrame, since: datetime) -> DataFrame:
    """Return net inserts, updates and deletes from the snapshot before `since` to the latest."""
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    earlier_seq = F.when(F.col("record_ts") < since, F.col("seq"))
    states_df = (
        _drop_null_keys(records)
        .groupBy("record_key")
        .agg(
            F.max_by("record_value", earlier_seq).alias("old_value"),
            F.max_by("record_value", "seq").alias("new_value"),
        )
    )
    change_kind = first_true(
        insert=old_value.isNull(), delete=new_value.isNull(), update=F.lit(True)
    )
    changed_df = states_df.filter(~old_value.eqNullSafe(new_value))
    return changed_df.select(
        "record_key", change_kind.alias("change_kind"), old_value, new_value
    )


def retractions(
    records: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Expand upserts into `seq, delta, record_value` rows: -1 for the old value, 1 for the new.

    Both rows are emitted even if the value is unchanged. `records` must be deduplicated.
    `initial_state` provides the starting `record_value` of each `record_key`.
    """
    df = _drop_null_keys(records).select("seq", "record_key", "record_value")
    if initial_state is not None:
        initial_values = initial_state.select("record_key", "record_value")
        df = df.unionByName(initial_values, allowMissingColumns=True)
    transitions = KeyOrder(df, "record_key", "seq").previous(
        before=F.col("record_value")
    )
    stacked_deltas = F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "record_value")
    deltas = transitions.select("seq", stacked_deltas.alias("delta", "record_value"))
    return deltas.dropna(subset=["seq", "record_value"])


def running_group_sizes(
    deltas: DataFrame, initial_sizes: DataFrame | None = None
) -> DataFrame:
    """Add the running group size `n` after each delta produced by `retractions`.

    `initial_sizes` provides the starting size `n` of each `record_value` group.
    """
    df = deltas.withColumn("n", F.col("delta").cast("long"))
    if initial_sizes is not None:
        df = df.unionByName(
            initial_sizes.select("record_value", "n"), allowMissingColumns=True
        )
    group_sizes = KeyOrder(df, "record_value", "seq", "delta").running(
        sums={"n": F.col("n")}
    )
    return group_sizes.filter(F.col("seq").isNotNull())


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.filter(F.col("record_key").isNotNull())
