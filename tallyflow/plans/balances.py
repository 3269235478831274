"""Plans that compute balances from `bank_transactions` and migrate `prior_balances`."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import balances
from tallyflow.jobs import backfills, merges
from tallyflow.jobs.publishing import transaction_log
from tallyflow.operators import fold
from tallyflow.plans.common import (
    EARLIER_STATE,
    cast_decimals_to_double,
    in_any_order,
    in_log_order,
    load_to_parse,
    load_transactions,
    log_path,
    create_locations,
    build_and_run,
    run_replays,
)
from tallyflow.sources.files import VERSION_COLUMN
from tallyflow.sources.replay import Replay
from tallyflow.sources.scratch import materialize, create_scratch_folder
from tallyflow.streaming import balances as live
from tallyflow.streaming.application import Locations


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table of each account's transaction count, balance and latest event time."""
    source_path = log_path(data_dir, "bank_transactions")
    output_dir = create_scratch_folder(spark, "balances")
    return cast_decimals_to_double(
        backfills.account_balances(spark, source_path, output_dir)
    )


def running_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the changelog of account state after each transaction."""
    source_path = log_path(data_dir, "bank_transactions")
    output_dir = create_scratch_folder(spark, "changelog")
    return cast_decimals_to_double(
        backfills.balance_changelog(spark, source_path, output_dir)
    )


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances by summing doubles in log order, to reconcile with systems that do so."""
    balance_fold = balances.floating_point_fold()
    transactions_df = materialize(
        load_transactions(spark, data_dir, "name", *balance_fold.inputs)
    )
    return fold.fold_by_key(transactions_df, "name", balance_fold)


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts where `fold_by_key` differs from the exact balances, with the drift."""
    transactions_df = load_transactions(
        spark, data_dir, *balances.INPUT_COLUMNS, "amount_text", "time_valid"
    )
    return balances.floating_point_drift(materialize(transactions_df))


def balance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy balance records into typed columns and re-serialize them losslessly."""
    screened_df = balances.validate_balances(
        load_to_parse(spark, data_dir, "prior_balances")
    )
    return balances.round_trip_balances(screened_df)


def audit_balance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy changelog for missing or duplicate updates, resets and time regressions."""
    screened_df = balances.validate_balances(
        load_to_parse(spark, data_dir, "prior_balances")
    )
    return balances.audit_changelog(screened_df)


def merge_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy balances and merge the new transactions into them."""
    output_dir = create_scratch_folder(spark, "merged-balances")
    merges.take_over_balances(spark, log_path(data_dir, "prior_balances"), output_dir)
    merges.merge_transactions(
        spark, log_path(data_dir, "bank_transactions"), output_dir
    )
    return cast_decimals_to_double(merges.balance_table(spark, output_dir).read())


def account_balances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest published state and its number of published updates."""
    locations = build_and_run(
        spark, live.balance_keeper, in_any_order(spark, data_dir, "bank_transactions")
    )
    published_df = live.published_balances(spark, locations)
    return cast_decimals_to_double(
        published_df.select("name", "n", "balance", "time_text", "published")
    )


def state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of the balance application's state store after it stops."""
    locations = build_and_run(
        spark, live.balance_keeper, in_any_order(spark, data_dir, "bank_transactions")
    )
    return cast_decimals_to_double(live.account_store(spark, locations).read())


def exactly_once_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing and checkpointing a batch; return the final changelog."""
    replay = in_log_order(spark, data_dir, "bank_transactions")
    locations = create_locations(spark, replay.inbox)
    failed_batch_ids = []

    def inject_failure(batch_id: int) -> None:
        failed_batch_ids.append(batch_id)
        raise RuntimeError(f"failure drill: crashing after publishing batch {batch_id}")

    replay.deliver_next()
    try:
        live.balance_keeper(spark, locations, on_published=inject_failure).catch_up()
    except StreamingQueryException:
        if not failed_batch_ids:
            raise
    replay.deliver_all()
    live.balance_keeper(spark, locations).catch_up()
    changelog_df = balances.decode_balances(live.balance_log(spark, locations).read())
    return cast_decimals_to_double(
        changelog_df.select("seq", "name", "n", "balance", "time_ms")
    )


def restore_balances_stream(
    spark: SparkSession, data_dir: str, cut: datetime = EARLIER_STATE
) -> DataFrame:
    """A recovery drill: run up to `cut`, then go on from the changelog with a new checkpoint."""
    records = load_to_parse(spark, data_dir, "bank_transactions")
    is_before_cutoff = F.col("record_ts") < cut
    initial_replay = Replay.at_once(records.filter(is_before_cutoff))
    initial_locations = build_and_run(spark, live.balance_keeper, initial_replay)

    recovery_replay = Replay.at_once(records.filter(~is_before_cutoff))
    recovery_locations = Locations(
        recovery_replay.inbox,
        initial_locations.output,
        create_scratch_folder(spark, "checkpoint"),
    )
    restored_df = live.restore_accounts(spark, recovery_locations).select(
        "name", F.col("n").alias("restored_n")
    )
    run_replays(live.balance_keeper(spark, recovery_locations), recovery_replay)

    published_df = live.published_balances(spark, recovery_locations).select(
        "name", "n", "balance", "time_ms"
    )
    return cast_decimals_to_double(
        published_df.join(restored_df, "name", "left").fillna({"restored_n": 0})
    )


def replay_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay quarantined records, then return balances with a `recovered` count."""
    replay = Replay.at_once(load_to_parse(spark, data_dir, "bank_transactions"))
    locations = build_and_run(spark, live.balance_keeper, replay)
    changelog = live.balance_log(spark, locations)
    first_replay_version = changelog.next_version()
    live.replay_quarantine(spark, locations, destination=replay.inbox)
    live.balance_keeper(spark, locations).catch_up()

    replayed_df = changelog.read().filter(F.col(VERSION_COLUMN) >= first_replay_version)
    recovered_counts = (
        replayed_df.groupBy("record_key").count().toDF("name", "recovered")
    )
    published_df = live.published_balances(spark, locations).select(
        "name", "n", "balance", "time_ms"
    )
    return cast_decimals_to_double(
        published_df.join(recovered_counts, "name", "left").fillna({"recovered": 0})
    )


def payments_to_balances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and balance application end to end, sharing only the transaction log."""
    replay = in_log_order(spark, data_dir, "payment_sends")
    producer_locations = create_locations(spark, replay.inbox)
    consumer_locations = create_locations(
        spark, transaction_log(spark, producer_locations.output).folder.path
    )
    applications = live.payment_publisher(
        spark, producer_locations
    ), live.balance_keeper(spark, consumer_locations)
    while replay.deliver_next():
        for application in applications:
            application.catch_up()
    published_df = live.published_balances(spark, consumer_locations)
    return cast_decimals_to_double(
        published_df.select("name", "n", "balance", "time_ms")
    )
