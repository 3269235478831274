"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordered import KeyOrder


def middle_values(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the `lower` and `upper` median and the count `n` of each key's non-null values.

    The median is the mean of the two, which are equal if the count is odd. Unlike Spark's
    `median`, this keeps decimals exact and does not collect a whole group in one task. `df` needs
    a `seq` column and should be materialized or cached.
    """
    df = df.dropna(subset=value_col)
    offsets = df.groupBy(key).agg((-F.count("*")).alias("_lead"))
    increments = df.select(key, value_col, "seq", F.lit(2).alias("_lead"))
    # The running sum starts at -n, so it equals the count of values seen minus the count remaining.
    order = KeyOrder(df, key, value_col, "seq")
    balance = F.col("_lead")
    return (
        order.over(increments.unionByName(offsets, allowMissingColumns=True))
        .running(sums={"_lead": balance})
        .groupBy(key)
        .agg(
            F.min(F.when(balance >= 0, F.col(value_col))).alias("lower"),
            F.min(F.when(balance > 0, F.col(value_col))).alias("upper"),
            F.max(balance).alias("n"),
        )
    )
