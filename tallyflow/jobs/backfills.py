"""Backfill jobs that rebuild results from a full stored log.

Each job overwrites `<output>/table` and `<output>/quarantine` and returns the written table. With
`strict`, a fatal record fails the job before anything is written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.domain import accounts, balances, preferences, transactions, words
from tallyflow.domain.preferences import DEFAULT_FORMAT, LineFormat
from tallyflow.operators import upserts
from tallyflow.operators.screening import (
    filter_accepted,
    fail_on,
    filter_rejected,
    prune_raw_columns,
)
from tallyflow.sources.outputs import write_table
from tallyflow.sources.records import read_log, ensure_min_partitions
from tallyflow.sources.scratch import cached, materialize

Transform = Callable[[DataFrame], DataFrame]


def word_counts(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Backfill the number of occurrences `n` of each `word`."""
    lines = read_log(spark, source)
    _write_quarantine(words.screen_lines(lines), output, words.FATAL if strict else ())
    counts = words.count_words(words.tokenize(ensure_min_partitions(lines)))
    return write_table(counts, f"{output}/table")


def preference_counts(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Backfill the current user count `n` for each `color` that was ever chosen."""

    def count_users_by_color(choices: DataFrame) -> DataFrame:
        return upserts.count_keys_by_value(choices).toDF("color", "n")

    return _backfill_from_choices(
        spark, source, output, strict, line_format, count_users_by_color
    )


def current_preferences(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Backfill each user's current color and total number of choices."""
    transform = preferences.current_preferences
    return _backfill_from_choices(spark, source, output, strict, line_format, transform)


def preference_changelog(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Backfill each retraction and addition as a `delta`, with the running count `n` per `color`."""

    def build_changelog(choices: DataFrame) -> DataFrame:
        running_counts = upserts.running_group_sizes(
            materialize(upserts.retractions(choices))
        )
        return running_counts.withColumnRenamed("record_value", "color")

    return _backfill_from_choices(
        spark, source, output, strict, line_format, build_changelog
    )


def typed_transactions(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Backfill the accepted transactions with typed columns."""
    columns = (*balances.INPUT_COLUMNS, "time_valid")
    return _backfill_from_transactions(
        spark, source, output, strict, lambda df: df, columns
    )


def account_balances(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Backfill each account's transaction count, exact balance and latest timestamp."""
    return _backfill_from_transactions(
        spark, source, output, strict, balances.account_balances
    )


def balance_changelog(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Backfill each account's count, balance and latest timestamp after every transaction."""

    def build_changelog(df: DataFrame) -> DataFrame:
        return balances.balance_changelog(df).drop("amount")

    return _backfill_from_transactions(spark, source, output, strict, build_changelog)


def daily_statements(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Backfill each account's deposits, withdrawals and closing balance, partitioned by day."""

    def build_statements(df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files while letting Spark split days too large for one task.
        return accounts.daily_statements(df).hint("rebalance", "event_day")

    return _backfill_from_transactions(
        spark, source, output, strict, build_statements, partition_by=["event_day"]
    )


def _backfill_from_choices(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool,
    line_format: LineFormat,
    transform: Transform,
) -> DataFrame:
    lines = preferences.screen_lines(read_log(spark, source), line_format)
    with cached(prune_raw_columns(lines, "user_name", "color")) as validated:
        _write_quarantine(
            validated, output, preferences.FATAL_REASONS if strict else ()
        )
        return write_table(
            transform(preferences.extract_choices(validated)), f"{output}/table"
        )


def _backfill_from_transactions(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool,
    transform: Transform,
    columns: Sequence[str] = balances.INPUT_COLUMNS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    records = ensure_min_partitions(read_log(spark, source))
    with cached(transactions.validate_and_deduplicate(records, *columns)) as validated:
        _write_quarantine(validated, output, transactions.FATAL if strict else ())
        result = transform(filter_accepted(validated).select("seq", *columns))
        return write_table(result, f"{output}/table", partition_by)


def _write_quarantine(
    validated: DataFrame, output: str, fatal_reasons: Sequence[str]
) -> None:
    fail_on(validated, fatal_reasons)
    write_table(filter_rejected(validated), f"{output}/quarantine")
