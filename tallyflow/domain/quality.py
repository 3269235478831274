"""Data quality reports for the three input logs: rejected records, duplicates and hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.domain import preferences, transactions, words
from tallyflow.functions.instants import HOUR_MS, floor_to
from tallyflow.operators.aggregates import heavy_keys
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.operators.screening import filter_accepted, filter_rejected


@dataclass(frozen=True)
class InputLog:
    """Validation and key extraction rules for one application's input log."""

    name: str
    application: str
    screen: Callable[[DataFrame], DataFrame]
    fatal: Sequence[str]
    keys: Callable[[DataFrame], DataFrame]
    has_copies: bool = False

    def once_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, skipping the shuffle if this log cannot contain duplicates."""
        return deduplicate_records(df) if self.has_copies else df


INPUT_LOGS = (
    InputLog(
        "text_lines",
        "words",
        words.screen_lines,
        words.FATAL,
        keys=lambda lines: words.tokenize(lines).select("word"),
    ),
    InputLog(
        "color_lines",
        "preferences",
        preferences.screen_lines,
        preferences.FATAL_REASONS,
        keys=lambda lines: lines.select("user_name"),
    ),
    InputLog(
        "bank_transactions",
        "balances",
        transactions.screen_transactions,
        transactions.FATAL,
        keys=lambda df: deduplicate_records(df.select("seq", "name")).select("name"),
        has_copies=True,
    ),
)


def bad_records(log: InputLog, records: DataFrame) -> DataFrame:
    """Return the deduplicated raw records that fail validation, with their `reason`."""
    rejected = log.once_each(filter_rejected(log.screen(records)))
    return rejected.select(F.lit(log.name).alias("log_name"), "*")


def strict_report(log: InputLog, records: DataFrame) -> DataFrame:
    """Return one row reporting whether a strict run would pass, and any first fatal record."""
    is_fatal = F.col("reason").isin(*log.fatal)
    first_fatal = F.min(F.when(is_fatal, F.struct("seq", "reason")))
    return log.once_each(log.screen(records).select("seq", "reason")).agg(
        F.lit(log.name).alias("log_name"),
        F.count("*").alias("records"),
        F.count_if(~is_fatal).alias("dropped"),
        F.count_if(is_fatal).alias("fatal"),
        first_fatal["seq"].alias("first_fatal_seq"),
        first_fatal["reason"].alias("first_fatal_reason"),
        (F.count_if(is_fatal) == 0).alias("passed"),
    )


def hourly_health(log: InputLog, records: DataFrame) -> DataFrame:
    """Count records, duplicates, null keys, rejected records and payload bytes per UTC hour."""
    metrics = log.screen(records).select(
        "seq",
        floor_to(F.unix_millis("record_ts"), HOUR_MS).alias("hour_ms"),
        F.col("record_key").isNull().alias("is_unkeyed"),
        F.col("reason").isNotNull().alias("is_rejected"),
        F.coalesce(F.octet_length("record_value"), F.lit(0)).alias("size"),
    )
    if log.has_copies:
        metrics = metrics.groupBy(*metrics.columns).agg(
            (F.count("*") - 1).alias("copies")
        )
    else:
        metrics = metrics.withColumn("copies", F.lit(0))
    return metrics.groupBy(F.lit(log.name).alias("log_name"), "hour_ms").agg(
        F.count("*").alias("records"),
        F.sum("copies").alias("copies"),
        F.count_if("is_unkeyed").alias("null_keys"),
        F.count_if("is_rejected").alias("rejected"),
        F.sum("size").alias("value_bytes"),
    )


def hot_keys(log: InputLog, records: DataFrame) -> DataFrame:
    """Return the keys that account for at least 1% of the application's rows after re-keying."""
    keys = log.keys(filter_accepted(log.screen(records))).toDF("key_text")
    return heavy_keys(keys, "key_text").select(
        F.lit(log.application).alias("application"), "*"
    )
