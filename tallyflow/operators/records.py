"""Per-record transformations. All are shuffle-free and support batch and streaming DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_records(records: DataFrame, condition: Column) -> DataFrame:
    """Keep the records for which `condition` is true."""
    return records.filter(condition)


def filter_not(records: DataFrame, condition: Column) -> DataFrame:
    """Keep records where `condition` is false or null, the complement of `filter_records`."""
    return records.filter(~condition.eqNullSafe(True))


def filter_allowed(records: DataFrame, allowed_values: Collection[str]) -> DataFrame:
    """Keep the records whose value is in `allowed_values`."""
    return records.filter(F.col("record_value").isin(*allowed_values))


def map_values(records: DataFrame, value: Column) -> DataFrame:
    """Replace each record's value, preserving its key and order."""
    return records.withColumn("record_value", value)


def flat_map_values(
    records: DataFrame, values: Column, position: str = "pos"
) -> DataFrame:
    """Explode `values` into one record per element, with the same key and a `position` column."""
    other_cols = [name for name in records.columns if name != "record_value"]
    return records.select(
        *other_cols, F.posexplode(values).alias(position, "record_value")
    )


def select_key(records: DataFrame, key: Column) -> DataFrame:
    """Replace each record's key with `key`."""
    return records.withColumn("record_key", key)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter, which would parse
    the payload again for each one. Spark does not push filters below a generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
