"""Additional streaming applications that consume the transaction stream.

They process the records that the balance application accepts and rely on it to quarantine the rest.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import accounts, balances, preferences
from tallyflow.domain.preferences import DEFAULT_FORMAT, LineFormat
from tallyflow.domain.transactions import (
    accepted_transactions,
    account_names,
    account_times,
    screen_transactions,
    valid_deliveries,
)
from tallyflow.functions.instants import HOUR_MS, MINUTE_MS, floor_to
from tallyflow.functions.numbers import MONEY_TOTAL
from tallyflow.operators.aggregates import update_totals
from tallyflow.operators.screening import filter_accepted
from tallyflow.operators.sessions import (
    activity_spans,
    merge_spans,
    explode_nearby_slots,
    explode_session_slots,
)
from tallyflow.sources.broker import Topic
from tallyflow.sources.outputs import DELETED_COLUMN, KeyedTable, Log
from tallyflow.sources.scratch import cached
from tallyflow.streaming.application import (
    Application,
    Batch,
    Locations,
    foreach_batch,
    run_concurrently,
    write_batches,
)
from tallyflow.streaming.balances import account_state

NO_COLOR = "none"
_HOLDING_FIELDS = ("accounts", "n", "balance")
_HOLDING_SCHEMA = f"accounts BIGINT, n BIGINT, balance {MONEY_TOTAL}"
_SPAN_SCHEMA = f"start_ms BIGINT, end_ms BIGINT, n BIGINT, total {MONEY_TOTAL}"
_SESSION_SCHEMA = f"name STRING, {_SPAN_SCHEMA}"
_SESSION_SLOT_SCHEMA = f"name STRING, slot BIGINT, spans ARRAY<STRUCT<{_SPAN_SCHEMA}>>"


def hourly_table(spark: SparkSession, at: Locations) -> KeyedTable:
    """Return the output table of `hourly_totals`."""
    schema = f"name STRING, hour_ms BIGINT, n BIGINT, total {MONEY_TOTAL}"
    return KeyedTable(spark, f"{at.output}/table", schema, ["name", "hour_ms"])


def hourly_totals(spark: SparkSession, at: Locations) -> Application:
    """Maintain a count and sum per account and event-time hour. Late records update past hours."""
    table = hourly_table(spark, at)
    totals = (
        accepted_transactions(at.stream(spark), *balances.INPUT_COLUMNS)
        .groupBy("name", floor_to(F.col("time_ms"), HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    )
    return Application(
        spark, "hourly-totals", at, {"totals": write_batches(totals, table.upsert)}
    )


def session_table(spark: SparkSession, at: Locations) -> KeyedTable:
    """Return the output table of `session_keeper`."""
    return KeyedTable(
        spark, f"{at.output}/table", _SESSION_SCHEMA, ["name", "start_ms"]
    )


def session_keeper(
    spark: SparkSession, at: Locations, gap_ms: int = 30 * MINUTE_MS
) -> Application:
    """Sessionize each account's transactions. Late records can extend or merge sessions.

    Spark's `session_window` is unsuitable because it either requires a watermark or rewrites all
    sessions in every batch. Instead, each account's sessions are bucketed into time slots of
    bounded size, and each transaction looks up the nearby slots.
    """
    table = session_table(spark, at)
    seen_ids = at.deliveries(spark)
    slot_state = at.state(spark, "sessions", _SESSION_SLOT_SCHEMA, "name", "slot")
    # Comparing counts is enough: a session can only gain transactions or be removed by a merge.
    is_changed = ~F.col("n").eqNullSafe(F.col("old_n"))

    def get_changed_slots(sessions: DataFrame) -> DataFrame:
        """Return the full contents of each slot that a changed session occupies or occupied."""
        start = F.col("start_ms")
        span = F.struct("start_ms", "end_ms", "n", "total").alias("span")
        new_slots = sessions.dropna(subset="n").select(
            "name",
            explode_session_slots(start, F.col("end_ms"), gap_ms),
            is_changed.alias("is_changed"),
            span,
        )
        old_slots = sessions.filter(is_changed & F.col("old_n").isNotNull()).select(
            "name",
            explode_session_slots(start, F.col("old_end_ms"), gap_ms),
            F.lit(True).alias("is_changed"),
        )
        return (
            new_slots.unionByName(old_slots, allowMissingColumns=True)
            .groupBy(*slot_state.keys)
            .agg(
                F.collect_list("span").alias("spans"),
                F.max("is_changed").alias("is_changed"),
            )
            .filter("is_changed")
        )

    def process_batch(batch: Batch) -> None:
        batch = batch.without_copies(seen_ids)
        slots = batch.opening(slot_state, batch.rows.select("name"))
        old_sessions = slots.select("name", F.inline("spans")).distinct()
        spans = activity_spans(batch.rows, "name", gap_ms).unionByName(old_sessions)
        old_stats = old_sessions.selectExpr(
            *table.keys, "n AS old_n", "end_ms AS old_end_ms"
        )
        joined = merge_spans(spans, "name", gap_ms).join(old_stats, table.keys, "full")
        with cached(old_sessions), cached(joined):
            changes = joined.filter(is_changed).withColumn(
                DELETED_COLUMN, F.col("n").isNull()
            )
            table.upsert(changes, batch.number)
            batch.update(slot_state, get_changed_slots(joined))

    records = at.stream(spark)
    state_keys = {
        slot_state: account_times(records).select(
            "name", explode_nearby_slots(F.col("time_ms"), gap_ms)
        )
    }
    stage = foreach_batch(
        valid_deliveries(records, *balances.INPUT_COLUMNS), process_batch, state_keys
    )
    return Application(spark, "sessions", at, {"sessions": stage})


def alert_log(spark: SparkSession, at: Locations) -> Log:
    """Return the output log of `overdraft_watch`."""
    return at.log(
        spark, f"seq BIGINT, name STRING, alert STRING, balance {MONEY_TOTAL}"
    )


def overdraft_watch(spark: SparkSession, at: Locations) -> Application:
    """Append one alert whenever a balance falls below zero, and one when it recovers."""
    state = account_state(spark, at)
    log = alert_log(spark, at)
    seen_ids = at.deliveries(spark)

    def process_batch(batch: Batch) -> None:
        batch = batch.without_copies(seen_ids)
        opening_balances = batch.opening(state)
        alerts = balances.overdraft_alerts(
            balances.balance_changelog(batch.rows, opening_balances)
        )
        run_concurrently(
            spark,
            lambda: batch.update(
                state, balances.account_balances(batch.rows, opening_balances)
            ),
            lambda: log.append(alerts, batch.number),
        )

    records = at.stream(spark)
    valid_records = valid_deliveries(records, *balances.INPUT_COLUMNS)
    stage = foreach_batch(valid_records, process_batch, {state: account_names(records)})
    return Application(spark, "overdrafts", at, {"alerts": stage})


def activity_sketches(spark: SparkSession, at: Locations) -> KeyedTable:
    """Return the output table of `activity_tracker`, used for `active_accounts` estimates."""
    return KeyedTable(
        spark, f"{at.output}/table", "log_day DATE, sketch BINARY", ["log_day"]
    )


def activity_tracker(spark: SparkSession, at: Locations) -> Application:
    """Maintain a fixed-size sketch of active accounts per day, without storing names or IDs."""
    table = activity_sketches(spark, at)
    sketches = accounts.daily_account_sketches(
        filter_accepted(screen_transactions(at.stream(spark)))
    )
    return Application(
        spark, "activity", at, {"sketches": write_batches(sketches, table.upsert)}
    )


def color_total_log(spark: SparkSession, at: Locations) -> Log:
    """Return the output log of `color_totals`. A color with no accounts left is emitted with 0."""
    return at.log(spark, f"color STRING, {_HOLDING_SCHEMA}")


def color_totals(
    spark: SparkSession,
    at: Locations,
    preferences_source: str | Topic,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> Application:
    """Aggregate accounts by their user's current color. The user key is the lowercased name.

    When either stream updates a user, their previous totals are retracted from the old color and
    their updated totals are added to the new one.
    """
    name_state = at.state(spark, "names", "name STRING", "name")
    user_schema = (
        f"user STRING, {_HOLDING_SCHEMA}, choice STRUCT<seq: BIGINT, color: STRING>"
    )
    user_state = at.state(spark, "users", user_schema, "user")
    log = color_total_log(spark, at)
    seen_ids = at.deliveries(spark)
    totals = at.totals(
        spark, "colors", f"color STRING, {_HOLDING_SCHEMA}, is_changed BOOLEAN"
    )

    def process_batch(batch: Batch) -> None:
        is_preference = F.col("name").isNull()
        transactions = seen_ids.admit(batch.rows.filter(~is_preference), batch.number)
        batch = replace(
            batch, rows=transactions.union(batch.rows.filter(is_preference)).drop("seq")
        )
        names = batch.rows.select("name").dropna().distinct()
        new_accounts = names.join(batch.opening(name_state), "name", "left_anti")
        previous_users = batch.opening(user_state)
        account_increments = new_accounts.select(
            _user_key(), F.lit(1).alias("accounts")
        )
        updated_users = _sum_holdings(
            batch.rows.drop("name"), account_increments, previous_users
        )
        deltas = _color_deltas(updated_users, 1).union(
            _color_deltas(previous_users, -1)
        )
        new_totals = update_totals(
            deltas, totals.read(before=batch.number), "color", _HOLDING_FIELDS
        )
        with cached(new_accounts), cached(previous_users), cached(updated_users):
            totals.replace(new_totals, batch.number)
            changed_totals = totals.read(before=batch.number + 1).filter("is_changed")
            run_concurrently(
                spark,
                lambda: batch.update(name_state, new_accounts),
                lambda: batch.update(user_state, updated_users),
                lambda: log.append(changed_totals, batch.number),
            )

    records = at.stream(spark)
    amounts = valid_deliveries(records, "name", "amount").select(
        "seq",
        "name",
        _user_key(),
        F.lit(1).alias("n"),
        F.col("amount").alias("balance"),
    )
    lines = replace(at, input=preferences_source).stream(spark, name="preferences")
    choices = filter_accepted(preferences.screen_lines(lines, line_format)).select(
        F.col("user_name").alias("user"), F.struct("seq", "color").alias("choice")
    )
    events = amounts.unionByName(choices, allowMissingColumns=True)
    name_keys = account_names(records)
    state_keys = {
        name_state: name_keys,
        user_state: name_keys.select(_user_key()).union(choices.select("user")),
    }
    return Application(
        spark,
        "color-totals",
        at,
        {"totals": foreach_batch(events, process_batch, state_keys)},
    )


def _user_key() -> Column:
    return F.lower("name").alias("user")


def _sum_holdings(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return each user's summed holdings and latest preference. Inputs may have missing columns."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _HOLDING_FIELDS)
    return df.groupBy("user").agg(*sums, F.max("choice").alias("choice"))


def _color_deltas(users: DataFrame, sign: int) -> DataFrame:
    color = F.coalesce("choice.color", F.lit(NO_COLOR)).alias("color")
    signed_columns = ((F.col(name) * sign).alias(name) for name in _HOLDING_FIELDS)
    return users.filter(F.col("accounts") > 0).select(color, *signed_columns)
