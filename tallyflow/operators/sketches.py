"""Mergeable, bounded-size sketches for distinct counts and frequent items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.ranking import top_rows

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14

FREQUENT_ITEMS_SCHEMA = "item STRING, estimate BIGINT, total BIGINT"


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(value), _REGISTER_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def merge_frequent_items(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact `item, n` counts into a summary of at most `capacity` rows.

    Every row holds the exact `total` of all counts merged so far. An `estimate` (0 for an unlisted
    item) undercounts by at most `total / capacity` and never overcounts. This is the
    Misra-Gries merge from Agarwal et al., "Mergeable Summaries" (PODS 2012).
    """
    totals_df = counts.select("n").union(summary.select("total").distinct())
    total = totals_df.agg(F.sum("n")).scalar()
    merged_df = (
        counts.select("item", "n")
        .union(summary.select("item", "estimate"))
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
    )
    top_items = top_rows(merged_df, [F.desc("n"), "item"], capacity)
    cutoff_count = F.max(F.when(F.col("place") == capacity, F.col("n")).otherwise(0))
    estimate = F.col("n") - cutoff_count.over(Window.partitionBy())
    return top_items.select("item", estimate.alias("estimate"), total.alias("total"))
