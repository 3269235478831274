"""Validate records and separate the valid ones from those to be quarantined.

A screened log contains the raw columns, any parsed columns, and a rejection `reason` that is null
if and only if the record is valid.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.records import with_column_once
from tallyflow.sources.records import RECORD_SCHEMA

QUARANTINE_SCHEMA = f"{RECORD_SCHEMA}, reason STRING"


class FatalRecordError(ValueError):
    """Raised when an invalid record fails a job in strict mode."""

    def __init__(self, seq: int, reason: str):
        super().__init__(f"fatal record at seq {seq}: {reason}")
        self.seq = seq
        self.reason = reason


def first_true(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def screen(records: DataFrame, **rejection_rules: Column) -> DataFrame:
    """Add a `reason` column naming the first rejection rule that each record matches."""
    return with_column_once(records, "reason", first_true(**rejection_rules))


def filter_accepted(screened_df: DataFrame) -> DataFrame:
    """Return the valid records without the `reason` column."""
    return screened_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(screened_df: DataFrame) -> DataFrame:
    """Return the rejected records with their reason, in raw form so they can be replayed."""
    rejected_df = screened_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "seq", "record_key", "record_value", "record_ts", "reason"
    )


def prune_raw_columns(screened_df: DataFrame, *parsed_cols: str) -> DataFrame:
    """Keep `parsed_cols` and null out the raw columns unless they are needed for quarantine.

    This makes a screened log cheap to cache or shuffle.
    """
    is_rejected = F.col("reason").isNotNull()
    raw_cols = ("record_key", "record_value", "record_ts")
    pruned_cols = (F.when(is_rejected, F.col(name)).alias(name) for name in raw_cols)
    return screened_df.select("seq", *pruned_cols, "reason", *parsed_cols)


def fail_on(screened_df: DataFrame, fatal_reasons: Collection[str]) -> None:
    """Raise `FatalRecordError` for the first record by `seq` with a fatal reason, if any."""
    if not fatal_reasons:
        return
    fatal_df = screened_df.filter(F.col("reason").isin(*fatal_reasons))
    first_fatal = fatal_df.agg(F.min(F.struct("seq", "reason"))).first()[0]
    if first_fatal is not None:
        raise FatalRecordError(first_fatal.seq, first_fatal.reason)


def upsert_outcome() -> Column:
    """Return a screened upsert's rejection reason, else 'deleted' for a tombstone, else 'ok'."""
    valid_outcome = first_true(deleted=F.col("record_value").isNull(), ok=F.lit(True))
    return F.coalesce("reason", valid_outcome).alias("outcome")
