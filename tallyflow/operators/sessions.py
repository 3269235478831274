"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated into one span per key and gap-sized time bucket. The number of rows per
key in the window that merges spans is therefore bounded by the time range, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.instants import floor_to

# Sessions are indexed by periods this many gaps long, which also caps the sessions per slot.
PERIOD_GAPS = 512


def activity_spans(events: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Aggregate `time_ms` and `amount` into gap-free spans of `start_ms, end_ms, n, total`."""
    spans = events.groupBy(key, floor_to(F.col("time_ms"), gap_ms)).agg(
        F.min("time_ms").alias("start_ms"),
        F.max("time_ms").alias("end_ms"),
        F.count("*").alias("n"),
        F.sum("amount").alias("total"),
    )
    return spans.select(key, "start_ms", "end_ms", "n", "total")


def explode_session_slots(start_ms: Column, end_ms: Column, gap_ms: int) -> Column:
    """Generate one row for each `slot` that a session is indexed under.

    Odd slots hold the sessions contained in one period. The even slot between two periods holds
    the session that crosses their boundary. At most one session can do so, so a long session can
    be reindexed without reading the other sessions at its far end.
    """
    start_slot = _period_slot(start_ms, gap_ms)
    end_slot = _period_slot(end_ms, gap_ms)
    boundary_slots = F.sequence(start_slot + 1, end_slot - 1, F.lit(2).cast("long"))
    return F.explode(
        F.when(start_slot == end_slot, F.array(start_slot)).otherwise(boundary_slots)
    ).alias("slot")


def explode_nearby_slots(time_ms: Column, gap_ms: int) -> Column:
    """Generate one row for each `slot` that may hold a session within `gap_ms` of `time_ms`."""
    start_slot, end_slot = (
        _period_slot(time_ms + offset, gap_ms) for offset in (-gap_ms, gap_ms)
    )
    return F.explode(F.sequence(start_slot - 1, end_slot + 1)).alias("slot")


def merge_spans(spans: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Merge spans that overlap or are at most `gap_ms` apart into sessions with the same schema."""
    window = Window.partitionBy(key).orderBy("start_ms", "end_ms")
    prev_max_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("start_ms") - prev_max_end_ms > gap_ms)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
        .drop("_session")
    )


def _period_slot(epoch_ms: Column, gap_ms: int) -> Column:
    period_ms = PERIOD_GAPS * gap_ms
    return (
        2 * F.call_function("div", floor_to(epoch_ms, period_ms), F.lit(period_ms)) + 1
    )
