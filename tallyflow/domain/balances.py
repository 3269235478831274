"""Account balances: transaction count `n`, exact `balance` and `time_ms` for each `name`.

`time_ms` is the latest transaction time, never earlier than the Unix epoch. A late transaction
updates the count and balance but not the time. Balance records are keyed by name and serialized as
{"count":2,"balance":3.75,"time":"2024-01-01T00:00:02.123Z"}.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.instants import format_instant, parse_instant
from tallyflow.functions.json_text import json_members, json_object, quoted, scalar_text
from tallyflow.functions.numbers import (
    MONEY_TOTAL,
    format_money,
    parse_double,
    parse_long,
    parse_money,
)
from tallyflow.operators.aggregates import latest_time
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.operators.fold import Fold, fold_by_key
from tallyflow.operators.ordered import KeyOrder
from tallyflow.operators.records import with_column_once
from tallyflow.operators.screening import (
    filter_accepted,
    first_true,
    screen,
    upsert_outcome,
)
from tallyflow.sources.scratch import materialize

PAYLOAD_FIELDS = ("count", "balance", "time")
BALANCE_SCHEMA = f"name STRING, n BIGINT, balance {MONEY_TOTAL}, time_ms BIGINT"
BALANCE_RECORD_SCHEMA = "seq BIGINT, record_key STRING, record_value STRING"
# Transaction columns used to compute balances.
INPUT_COLUMNS = ("name", "amount", "time_ms")


def account_balances(
    transactions: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Aggregate `transactions` per account, starting from its `opening` balance or zero."""
    return (
        _balance_deltas(transactions, opening)
        .groupBy("name")
        .agg(
            F.sum("n").alias("n"),
            F.sum("balance").alias("balance"),
            latest_time("time_ms").alias("time_ms"),
        )
    )


def balance_changelog(
    transactions: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Return each transaction's `seq`, `amount` and account state, accumulated in `seq` order.

    `transactions` is read more than once and should be materialized or cached.
    """
    order = KeyOrder(transactions, "name", "seq").over(
        _balance_deltas(transactions, opening)
    )
    states = order.running(
        sums={"n": F.col("n"), "balance": F.col("balance")},
        maxima={"time_ms": F.greatest("time_ms", F.lit(0))},
    )
    return states.filter(F.col("seq").isNotNull())


def overdraft_alerts(changelog: DataFrame) -> DataFrame:
    """Emit an alert when a balance turns negative ('overdrawn') or non-negative ('recovered')."""
    is_negative = F.col("balance") < 0
    was_negative = F.col("balance") < F.col("amount")
    alert = F.when(is_negative, "overdrawn").otherwise("recovered").alias("alert")
    return changelog.filter(is_negative != was_negative).select(
        "seq", "name", alert, "balance"
    )


def floating_point_fold() -> Fold:
    """Build a fold that matches, bit for bit, a system that sums amounts as doubles in log order.

    In that system, a transaction with an invalid time overwrites the account's `time_ms`, even
    with an earlier value.
    """

    def update_state(account: Column, row: Column) -> Column:
        latest = F.greatest(account["time_ms"], row["time_ms"])
        return F.struct(
            (account["n"] + 1).alias("n"),
            (account["balance"] + row["amount_text"].cast("double")).alias("balance"),
            F.when(row["time_valid"], latest)
            .otherwise(row["time_ms"])
            .alias("time_ms"),
        )

    initial_state = _zero_struct("n BIGINT", "balance DOUBLE", "time_ms BIGINT")
    return Fold(("amount_text", "time_ms", "time_valid"), initial_state, update_state)


def floating_point_drift(transactions: DataFrame) -> DataFrame:
    """Return accounts whose balance or time under `floating_point_fold` differs from the exact one.

    Consumers will see these differences when migrating from a floating-point system.
    `transactions` needs the columns for both calculations and should be materialized or cached.
    """
    exact_balances = account_balances(transactions).withColumn(
        "balance", F.col("balance").cast("double")
    )
    float_balances = fold_by_key(
        transactions, "name", floating_point_fold()
    ).selectExpr("name", "balance AS folded_balance", "time_ms AS folded_time_ms")
    drift = F.col("folded_balance") - F.col("balance")
    has_drift = (drift != 0) | (F.col("folded_time_ms") != F.col("time_ms"))
    return (
        exact_balances.join(float_balances, "name")
        .filter(has_drift)
        .withColumn("drift", drift)
    )


def no_overdraft_fold() -> Fold:
    """Build a fold that tracks exact balances and declines transactions that would overdraw."""

    def update_state(account: Column, row: Column) -> Column:
        new_balance = account["balance"] + row["amount"]
        has_funds = new_balance >= 0
        return F.struct(
            (account["applied"] + has_funds.cast("long")).alias("applied"),
            (account["declined"] + (~has_funds).cast("long")).alias("declined"),
            F.when(has_funds, new_balance)
            .otherwise(account["balance"])
            .alias("balance"),
        )

    initial_state = _zero_struct(
        "applied BIGINT", "declined BIGINT", f"balance {MONEY_TOTAL}"
    )
    return Fold(("amount",), initial_state, update_state)


def encode_balances(changelog: DataFrame) -> DataFrame:
    """Serialize a changelog as balance records, at full precision so they can be restored."""
    value = _balance_json(format_money(F.col("balance")))
    return changelog.select(
        "seq", F.col("name").alias("record_key"), value.alias("record_value")
    )


def decode_balances(records: DataFrame) -> DataFrame:
    """Parse records written by `encode_balances`, adding the balance columns and `time_text`."""

    def extract_between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index("record_value", start, -1), end, 1)

    balance_text = extract_between('"balance":', ",")
    time_text = extract_between('"time":"', '"')
    return records.withColumns(
        {
            "n": extract_between('"count":', ",").try_cast("long"),
            "balance_text": balance_text,
            "time_text": time_text,
            "time_ms": parse_instant(time_text),
            "name": F.col("record_key"),
            "balance": balance_text.cast(MONEY_TOTAL),
        }
    )


def latest_published_balances(records: DataFrame) -> DataFrame:
    """Return each account's state from its `encode_balances` record with the highest count.

    `published` is the number of records for the account. Only the latest record is fully parsed.
    """
    count = F.substring_index(F.substring_index("record_value", ",", 1), ":", -1).cast(
        "long"
    )
    latest = records.groupBy("record_key").agg(
        F.max_by("record_value", count).alias("record_value"),
        F.count("*").alias("published"),
    )
    return decode_balances(latest).select(
        "name", "n", "balance", "time_ms", "time_text", "published"
    )


def validate_balances(records: DataFrame) -> DataFrame:
    """Parse external records, adding the balance columns, `balance_text` and quarantine `reason`.

    A null value is a tombstone that closes the account. It is valid and has a null `n`.
    """
    typed = _with_payload_fields(records).withColumns(
        {"name": F.col("record_key"), "balance": parse_money(F.col("balance_text"))}
    )
    is_incomplete = (
        F.col("n").isNull() | F.col("balance").isNull() | F.col("time_ms").isNull()
    )
    return screen(
        typed,
        null_key=F.col("name").isNull(),
        invalid=F.col("record_value").isNotNull() & is_incomplete,
    )


def round_trip_balances(validated: DataFrame) -> DataFrame:
    """Return each record's `outcome`, plus its typed fields and `exported` JSON when 'ok'."""
    is_ok = F.col("reason").isNull() & F.col("record_value").isNotNull()
    typed = validated.select(
        "seq",
        "name",
        upsert_outcome(),
        F.when(is_ok, F.col("n")).alias("n"),
        F.when(is_ok, parse_double(F.col("balance_text"))).alias("balance"),
        F.when(is_ok, F.col("time_ms")).alias("time_ms"),
    )
    exported = _balance_json(F.col("balance").cast("string"))
    return deduplicate_records(typed).withColumn(
        "exported", F.when(F.col("outcome") == "ok", exported)
    )


def closing_balances(validated: DataFrame) -> DataFrame:
    """Return each account's state from its latest valid record, excluding closed accounts."""
    latest = (
        filter_accepted(validated)
        .groupBy("name")
        .agg(
            F.max_by("n", "seq").alias("n"),
            F.max_by("balance", "seq").alias("balance"),
            F.greatest(F.max_by("time_ms", "seq"), F.lit(0)).alias("time_ms"),
        )
    )
    return latest.dropna(subset="n")


def audit_changelog(validated: DataFrame) -> DataFrame:
    """Return valid records that are inconsistent with the account's previous record.

    `finding` names the inconsistency. An account's first record and the first record after a
    tombstone have no prior state and are never flagged.
    """
    versions = materialize(
        deduplicate_records(
            filter_accepted(validated).select("seq", "name", "n", "time_ms")
        )
    )
    n = F.col("n")
    time_ms = F.col("time_ms")
    previous_n = F.col("previous_n")
    with_previous = KeyOrder(versions, "name", "seq").previous(
        previous_seq=F.col("seq"), previous_n=n, previous_ms=time_ms
    )
    finding = first_true(
        count_fell=n < previous_n,
        count_repeated=n == previous_n,
        count_gap=n > F.try_add(previous_n, F.lit(1)),
        time_fell=time_ms < F.col("previous_ms"),
    )
    findings = with_previous.select(
        "seq", "name", finding.alias("finding"), n, "previous_seq", previous_n
    )
    return findings.dropna(subset="finding")


def _balance_deltas(transactions: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Convert transactions to balance deltas. Opening balances have a null `seq` and sort first."""
    deltas = transactions.select(
        "seq",
        "name",
        F.lit(1).cast("long").alias("n"),
        F.col("amount").alias("balance"),
        "time_ms",
        "amount",
    )
    if opening is None:
        return deltas
    opening_balances = opening.select("name", "n", "balance", "time_ms")
    return deltas.unionByName(opening_balances, allowMissingColumns=True)


def _with_payload_fields(records: DataFrame) -> DataFrame:
    count, balance, time = (
        scalar_text(F.col("payload")[field]) for field in PAYLOAD_FIELDS
    )
    parsed = with_column_once(
        records, "payload", json_members(F.col("record_value"), PAYLOAD_FIELDS)
    )
    payload_cols = {"n": parse_long(count), "balance_text": balance, "time_text": time}
    typed = parsed.withColumns(payload_cols).withColumn(
        "time_ms", parse_instant(F.col("time_text"))
    )
    return typed.drop("payload")


def _balance_json(balance_text: Column) -> Column:
    time = quoted(format_instant(F.col("time_ms")))
    return json_object(count=F.col("n").cast("string"), balance=balance_text, time=time)


def _zero_struct(*fields: str) -> Column:
    return F.struct(*(F.lit(0) for _ in fields)).cast(f"STRUCT<{', '.join(fields)}>")
