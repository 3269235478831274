"""Top-k queries. Each task keeps only its local top rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order_cols: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order_cols`, with a 1-based rank in `place`."""
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(k).select(rank.alias("place"), "*")


def top_rows_per_group(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order_cols`, with a 1-based rank in `place`."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
