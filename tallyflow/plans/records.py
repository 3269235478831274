"""Plans that demonstrate the basic record operators, each on the log it is used for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain.preferences import COLORS
from tallyflow.domain.transactions import with_payload
from tallyflow.functions.json_text import scalar_text
from tallyflow.functions.text import split_fields, split_words
from tallyflow.operators import aggregates, records
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.plans.common import (
    cast_decimals_to_double,
    load,
    load_choices,
    load_to_parse,
    load_transactions,
)
from tallyflow.sources.outputs import Log
from tallyflow.sources.records import RECORD_SCHEMA
from tallyflow.sources.scratch import create_scratch_folder

_OUTPUT_COLUMNS = ("seq", "record_key", "record_value")


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preference lines that contain a comma."""
    lines = load(spark, data_dir, "color_lines")
    return records.filter_records(lines, F.col("record_value").contains(",")).select(
        *_OUTPUT_COLUMNS
    )


def filter_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transaction records with a missing or empty name, and deduplicate the rest."""
    parsed_df = with_payload(load_to_parse(spark, data_dir, "bank_transactions"))
    is_name_missing = F.coalesce(scalar_text(F.col("payload.name")), F.lit("")) == ""
    return deduplicate_records(
        records.filter_not(parsed_df, is_name_missing).select(*_OUTPUT_COLUMNS)
    )


def filter_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated color updates whose value is an allowed color."""
    updates = load(spark, data_dir, "color_updates")
    return deduplicate_records(
        records.filter_allowed(updates, COLORS).select(*_OUTPUT_COLUMNS)
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the text lines, preserving their keys."""
    lines = load(spark, data_dir, "text_lines")
    return records.map_values(lines, F.lower("record_value")).select(*_OUTPUT_COLUMNS)


def flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each text line into one record per word, preserving the line's key."""
    lines = load(spark, data_dir, "text_lines")
    tokens = records.flat_map_values(lines, split_words(F.col("record_value")))
    return tokens.select("seq", "pos", "record_key", "record_value")


def select_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the preference lines by their lowercased first field."""
    user = F.get(split_fields(F.col("record_value"), ","), 0)
    return records.select_key(load(spark, data_dir, "color_lines"), user).select(
        *_OUTPUT_COLUMNS
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated transaction records per key, ignoring null values."""
    log = load(spark, data_dir, "bank_transactions").drop("record_ts")
    # Only the presence of a value matters, so replace payloads with a flag to shrink the shuffle.
    flagged_df = records.map_values(
        log, F.when(F.col("record_value").isNotNull(), True)
    )
    return aggregates.count_by_key(deduplicate_records(flagged_df))


def totals_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and exact total amount for each account."""
    amounts = load_transactions(spark, data_dir, "name", "amount")
    return cast_decimals_to_double(aggregates.totals_by_key(amounts, "name", "amount"))


def latest_time_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest transaction time, with the Unix epoch as a lower bound."""
    times = load_transactions(spark, data_dir, "name", "time_ms")
    return aggregates.latest_time_by_key(times, "name", "time_ms")


def record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all choices, keyed by user, to a log and read them back."""
    log = Log(spark, create_scratch_folder(spark, "choices"), RECORD_SCHEMA)
    log.append_missing(load_choices(spark, data_dir, "record_ts"), "seq")
    return log.read().select(
        *_OUTPUT_COLUMNS, F.unix_millis("record_ts").alias("record_ms")
    )
