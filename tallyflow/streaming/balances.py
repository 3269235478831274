"""The account balance application and its upstream transaction producers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import balances, payments, transactions
from tallyflow.jobs.publishing import quarantine_log, transaction_log
from tallyflow.operators.screening import filter_accepted, fail_on
from tallyflow.sources.broker import Topic
from tallyflow.sources.files import VERSION_COLUMN, Folder
from tallyflow.sources.outputs import KeyedTable, Log, anti_join_by_id
from tallyflow.sources.records import PAYMENT_SCHEMA, RECORD_SCHEMA
from tallyflow.sources.scratch import cached, materialize
from tallyflow.streaming.application import (
    Application,
    Batch,
    Locations,
    foreach_batch,
    run_concurrently,
    write_batches,
)
from tallyflow.streaming.intake import Intake
from tallyflow.streaming.pairing import pair_checkpoint
from tallyflow.streaming.state import INITIAL_VERSION, KeyedState


def balance_log(spark: SparkSession, at: Locations) -> Log:
    """Return the changelog published by `balance_keeper`, with one record per transaction."""
    return at.log(spark, balances.BALANCE_RECORD_SCHEMA)


def account_store(spark: SparkSession, at: Locations) -> KeyedTable:
    """Return the table of current accounts, which is safe to read while the application runs."""
    return KeyedTable(
        spark, f"{at.checkpoint}/stores/accounts", balances.BALANCE_SCHEMA, ["name"]
    )


def account_state(spark: SparkSession, at: Locations) -> KeyedState:
    """Return the keyed state used for per-batch account lookups."""
    return at.state(spark, "accounts", balances.BALANCE_SCHEMA, "name")


def published_balances(spark: SparkSession, at: Locations) -> DataFrame:
    """Return each account's latest balance in the changelog, with its `published` record count."""
    return balances.latest_published_balances(balance_log(spark, at).read())


def balance_keeper(
    spark: SparkSession,
    at: Locations,
    strict: bool = False,
    on_published: Callable[[int], None] | None = None,
) -> Application:
    """Publish an account's count, balance and latest timestamp once per transaction.

    Transactions are applied batch by batch, and in `seq` order within a batch. `on_published` is
    called with the batch ID after the output becomes visible but before the batch is committed.
    """
    intake = Intake(spark, at)
    log = balance_log(spark, at)
    store = account_store(spark, at)
    state = account_state(spark, at)
    base_version = max(_restore_point(spark, at).numbered(VERSION_COLUMN), default=0)
    # Restored accounts occupy version 0 of the store.
    store_offset = 1 if base_version else 0

    def process_batch(batch: Batch) -> None:
        validated_df = batch.rows
        if base_version:
            validated_df = materialize(
                _filter_unprocessed(validated_df, log, intake.quarantine, base_version)
            )
        fail_on(validated_df, transactions.FATAL if strict else ())
        version = base_version + batch.number
        accepted_df = filter_accepted(validated_df)
        opening_balances = batch.opening(state)
        records = balances.encode_balances(
            balances.balance_changelog(accepted_df, opening_balances)
        )
        with cached(
            balances.account_balances(accepted_df, opening_balances)
        ) as closing_balances:
            run_concurrently(
                spark,
                lambda: intake.record(validated_df, version),
                lambda: batch.update(state, closing_balances),
                lambda: store.upsert(closing_balances, store_offset + batch.number),
                lambda: at.publish(log, records, version),
            )
        if on_published is not None:
            on_published(batch.number)

    records = at.stream(spark)
    deduplicated_df = transactions.validate_and_deduplicate(
        records, *balances.INPUT_COLUMNS
    )
    stage = foreach_batch(
        deduplicated_df, process_batch, {state: transactions.account_names(records)}
    )
    return Application(spark, "balances", at, {"changelog": stage}, base_version)


def replay_quarantine(
    spark: SparkSession, at: Locations, destination: str | Topic
) -> DataFrame:
    """Repair and republish records quarantined by `balance_keeper`; return the unrepairable ones.

    `destination` is the transaction log: either a topic or a directory, where records are written
    under `repaired`. Records keep their `seq` and `record_ts`, and reruns do not republish them.
    """
    is_topic = isinstance(destination, Topic)
    repaired_log = Log(
        spark, f"{at.output if is_topic else destination}/repaired", RECORD_SCHEMA
    )

    def get_unrepaired_records() -> DataFrame:
        quarantined_df = Intake(spark, at).quarantine.read().drop(VERSION_COLUMN)
        return quarantined_df.join(repaired_log.read(), "seq", "left_anti")

    repaired_df = materialize(
        transactions.repair_transactions(get_unrepaired_records())
    )
    if not repaired_df.isEmpty():
        if is_topic:
            destination.send(repaired_df)
        repaired_log.append(repaired_df)
    return get_unrepaired_records()


def restore_accounts(spark: SparkSession, at: Locations) -> DataFrame:
    """Prepare a new checkpoint from the changelog at `at.output`; return the restored accounts.

    This is the way back after a checkpoint is lost, or when the number of state partitions must
    change. `balance_keeper` then continues the same changelog. It needs only new input, and skips
    any old record that is already published or quarantined.
    """
    store = account_store(spark, at)
    restore_dir = _restore_point(spark, at)
    if not restore_dir.exists():
        if Folder(spark, f"{at.checkpoint}/changelog").exists():
            raise ValueError(
                f"{at.checkpoint} is in use; restore into a new checkpoint"
            )
        intake = Intake(spark, at)
        logs = (balance_log(spark, at), intake.quarantine, intake.ledger)
        if base_version := max(log.next_version() for log in logs):
            store.upsert(published_balances(spark, at), version=0)
            account_state(spark, at).update(store.read(before=1), INITIAL_VERSION)
            pair_checkpoint(Folder(spark, at.output), Folder(spark, at.checkpoint))
            (restore_dir / f"{VERSION_COLUMN}={base_version}").create()
    return store.read(before=1 if restore_dir.exists() else 0)


def payment_publisher(spark: SparkSession, at: Locations) -> Application:
    """Publish a stream of typed payment attempts as JSON transactions, once per payment."""
    log = transaction_log(spark, at.output)
    quarantine = quarantine_log(spark, at.output)
    # A consumer may start before the first payment is published.
    log.folder.create()

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            spark,
            lambda: quarantine.append(batch.rows.dropna(subset="reason"), batch.number),
            lambda: at.publish(
                log, payments.encode_payments(filter_accepted(batch.rows)), batch.number
            ),
        )

    validated_df = payments.validate_payments(at.stream(spark, PAYMENT_SCHEMA))
    return Application(
        spark,
        "payments",
        at,
        {"transactions": foreach_batch(validated_df, process_batch)},
    )


def demo_publisher(
    spark: SparkSession, at: Locations, rows_per_second: int = 100
) -> Application:
    """Publish synthetic transactions at a fixed rate for demos and consumer load tests."""
    log = transaction_log(spark, at.output)
    log.folder.create()
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    events_df = rate_df.select(
        F.col("value").alias("seq"), F.col("timestamp").alias("record_ts")
    )
    records = payments.encode_payments(payments.synthetic_payments(events_df))
    stage = write_batches(records, partial(at.publish, log))
    return Application(spark, "demo", at, {"transactions": stage})


def _restore_point(spark: SparkSession, at: Locations) -> Folder:
    """Return the marker directory that records the first output version after a restore."""
    return Folder(spark, f"{at.checkpoint}/restored")


def _filter_unprocessed(
    validated_df: DataFrame, log: Log, quarantine: Log, before: int
) -> DataFrame:
    """Drop valid records published, and invalid ones quarantined, in versions below `before`."""

    def exclude_written(df: DataFrame, output_log: Log) -> DataFrame:
        return anti_join_by_id(
            df,
            output_log.read().filter(F.col(VERSION_COLUMN) < before).select("seq"),
            "seq",
        )

    is_valid = F.col("reason").isNull()
    unpublished_df = exclude_written(validated_df.filter(is_valid), log)
    return unpublished_df.union(
        exclude_written(validated_df.filter(~is_valid), quarantine)
    )
