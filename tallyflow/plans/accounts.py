"""Account reports, streaming tables and models built from `bank_transactions`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import accounts, balances
from tallyflow.domain.transactions import (
    account_names,
    screen_transactions,
    valid_deliveries,
)
from tallyflow.jobs import backfills, training
from tallyflow.operators.screening import filter_accepted
from tallyflow.plans.common import (
    HOLDOUT_START,
    cast_decimals_to_double,
    in_any_order,
    in_log_order,
    load_choices,
    load_to_parse,
    load_transactions,
    log_path,
    create_locations,
    build_and_run,
    run_replays,
)
from tallyflow.sources.files import VERSION_COLUMN
from tallyflow.sources.scratch import create_scratch_folder
from tallyflow.streaming import accounts as live
from tallyflow.streaming import folds


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 accounts with the highest balances."""
    return cast_decimals_to_double(
        accounts.top_accounts(load_transactions(spark, data_dir, "name", "amount"))
    )


def daily_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's daily deposits, withdrawals and closing balance, partitioned by day."""
    source_path = log_path(data_dir, "bank_transactions")
    output_dir = create_scratch_folder(spark, "statements")
    return cast_decimals_to_double(
        backfills.daily_statements(spark, source_path, output_dir)
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that arrived after a newer one for the same account, with their lag."""
    transactions_df = load_transactions(
        spark, data_dir, "name", "time_ms", "time_valid"
    )
    return accounts.late_transactions(transactions_df)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is an outlier for their account."""
    transactions_df = load_transactions(spark, data_dir, "name", "amount")
    return cast_decimals_to_double(accounts.find_amount_outliers(transactions_df))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each account's transaction amounts."""
    return accounts.amount_quantiles(
        load_transactions(spark, data_dir, "name", "amount")
    )


def audit_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that have transactions with a missing or mismatched record key."""
    return accounts.key_audit(load_transactions(spark, data_dir, "name", "record_key"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by the record keys of their transactions."""
    screened_df = screen_transactions(
        load_to_parse(spark, data_dir, "bank_transactions")
    )
    return accounts.linked_accounts(filter_accepted(screened_df))


def transactions_with_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the customer's preferred color as of its record timestamp."""
    transactions_df = load_transactions(spark, data_dir, "name", "amount", "record_ts")
    enriched_df = accounts.with_preference(
        transactions_df, load_choices(spark, data_dir, "record_ts")
    )
    return cast_decimals_to_double(enriched_df.drop("record_ts"))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a segmentation model, and assign each account to one of five segments."""
    model_dir = create_scratch_folder(spark, "segment-model")
    return training.account_segments(
        spark, log_path(data_dir, "bank_transactions"), model_dir
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and save an hourly volume model on data before `start`, then forecast the next week."""
    model_dir = create_scratch_folder(spark, "volume-model")
    return training.hourly_load(
        spark, log_path(data_dir, "bank_transactions"), model_dir, start
    )


def hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming table of transaction counts and sums per account and hour."""
    locations = build_and_run(
        spark, live.hourly_totals, in_any_order(spark, data_dir, "bank_transactions")
    )
    return cast_decimals_to_double(live.hourly_table(spark, locations).read())


def account_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming table of each account's activity sessions."""
    locations = build_and_run(
        spark, live.session_keeper, in_any_order(spark, data_dir, "bank_transactions")
    )
    return cast_decimals_to_double(live.session_table(spark, locations).read())


def overdraft_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of alerts emitted when a balance falls below zero or recovers."""
    locations = build_and_run(
        spark, live.overdraft_watch, in_log_order(spark, data_dir, "bank_transactions")
    )
    return cast_decimals_to_double(
        live.alert_log(spark, locations).read().drop(VERSION_COLUMN)
    )


def fold_by_key_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming balances, declining any transaction that would cause an overdraft."""
    fold = balances.no_overdraft_fold()
    replay = in_log_order(spark, data_dir, "bank_transactions")
    locations = create_locations(spark, replay.inbox)
    records = locations.stream(spark)
    transactions_df = valid_deliveries(records, "name", *fold.inputs)
    names_df = account_names(records)
    application = folds.build_keyed_fold_app(
        spark, locations, transactions_df, "name", fold, has_copies=True, keys=names_df
    )
    run_replays(application, replay)
    return cast_decimals_to_double(
        folds.fold_log(spark, locations, transactions_df, "name", fold).read_latest(
            "name"
        )
    )


def approx_active_accounts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming estimates of active accounts per day and trailing week."""
    locations = build_and_run(
        spark, live.activity_tracker, in_any_order(spark, data_dir, "bank_transactions")
    )
    return accounts.active_accounts(live.activity_sketches(spark, locations).read())


def balances_by_color_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming account totals, grouped by each customer's current color."""
    transaction_replay = in_any_order(spark, data_dir, "bank_transactions")
    color_replay = in_any_order(spark, data_dir, "color_lines")
    locations = create_locations(spark, transaction_replay.inbox)
    run_replays(
        live.color_totals(spark, locations, color_replay.inbox),
        transaction_replay,
        color_replay,
    )
    totals_df = live.color_total_log(spark, locations).read_latest("color")
    return cast_decimals_to_double(totals_df.filter(F.col("accounts") > 0))
