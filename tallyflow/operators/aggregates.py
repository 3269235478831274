"""Order-independent per-key aggregates.

Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(records: DataFrame) -> DataFrame:
    """Return the record count `n` per key, ignoring records with a null key or value."""
    non_null_df = records.dropna(subset=["record_key", "record_value"])
    return non_null_df.groupBy("record_key").agg(F.count("*").alias("n"))


def totals_by_key(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Return the count `n` and signed `total` of amounts per key. Decimal totals are exact."""
    non_null_df = df.dropna(subset=[key, amount_col])
    return non_null_df.groupBy(key).agg(
        F.count("*").alias("n"), F.sum(amount_col).alias("total")
    )


def latest_time(time_ms_col: str) -> Column:
    """Return an aggregate for the maximum time, as a monotonic clock that starts at the epoch."""
    return F.greatest(F.max(time_ms_col), F.lit(0))


def latest_time_by_key(df: DataFrame, key: str, time_ms_col: str) -> DataFrame:
    """Return the maximum time per key in epoch milliseconds, with a lower bound of 0."""
    non_null_df = df.dropna(subset=[key, time_ms_col])
    return non_null_df.groupBy(key).agg(latest_time(time_ms_col).alias(time_ms_col))


def heavy_keys(df: DataFrame, key: str, one_in: int = 100) -> DataFrame:
    """Return the keys with at least 1 / `one_in` of all rows, with their count `n` and `share`."""
    counts = df.groupBy(key).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") * one_in >= total).withColumn(
        "share", F.col("n") / total
    )


def update_totals(
    deltas: DataFrame, previous_totals: DataFrame, key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add signed `deltas` to `previous_totals`. `is_changed` flags new and changed totals."""
    combined = deltas.withColumn("_is_delta", F.lit(True)).unionByName(
        previous_totals.select(key, *sum_cols, F.lit(False).alias("_is_delta"))
    )
    is_changed = F.bool_and("_is_delta")
    for name in sum_cols:
        is_changed |= F.sum(F.when(F.col("_is_delta"), F.col(name)).otherwise(0)) != 0
    totals = (F.sum(name).alias(name) for name in sum_cols)
    return combined.groupBy(key).agg(*totals, is_changed.alias("is_changed"))
