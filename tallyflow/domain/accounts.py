"""Account reports. Each expects valid transactions with the columns named in its docstring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.instants import utc_date
from tallyflow.operators.aggregates import totals_by_key
from tallyflow.operators.asof import as_of_join
from tallyflow.operators.graph import connected_components
from tallyflow.operators.medians import middle_values
from tallyflow.operators.ordered import KeyOrder
from tallyflow.operators.ranking import top_rows
from tallyflow.operators.sketches import distinct_estimate, distinct_sketch
from tallyflow.sources.scratch import materialize


def top_accounts(transactions: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` accounts by total `amount`, breaking ties by `name`."""
    balances = totals_by_key(transactions, "name", "amount").withColumnRenamed(
        "total", "balance"
    )
    return top_rows(balances, [F.desc("balance"), "name"], k)


def daily_statements(transactions: DataFrame) -> DataFrame:
    """Compute count, deposits, withdrawals and closing balance per `name` and UTC day of `time_ms`.

    The closing balance is a running sum of daily totals, so each window partition has at most one
    row per day.
    """
    amount = F.col("amount")
    daily = transactions.groupBy(
        "name", utc_date(F.col("time_ms")).alias("event_day")
    ).agg(
        F.count("*").alias("n"),
        F.sum(F.greatest(amount, F.lit(0))).alias("deposits"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("withdrawals"),
        F.sum(amount).alias("net"),
    )
    closing_balance = F.sum("net").over(Window.partitionBy("name").orderBy("event_day"))
    return daily.withColumn("closing_balance", closing_balance).drop("net")


def late_transactions(transactions: DataFrame) -> DataFrame:
    """Return out-of-order transactions, ignoring rows that are not `time_valid`.

    `late_ms` is how far `time_ms` lags behind the maximum seen so far for the same `name`.
    """
    timestamped = materialize(
        transactions.filter("time_valid").select("seq", "name", "time_ms")
    )
    with_max_time = KeyOrder(timestamped, "name", "seq").running(
        maxima={"reached_ms": F.col("time_ms")}
    )
    late_ms = (F.col("reached_ms") - F.col("time_ms")).alias("late_ms")
    return with_max_time.select("seq", "name", "time_ms", late_ms).filter(
        F.col("late_ms") > 0
    )


def amount_quantiles(transactions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the count and p50/p90/p99 of `amount` per `name`, with rank error 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    accounts = transactions.groupBy("name").agg(
        F.count("*").alias("n"), quantiles.alias("at")
    )
    quantile_cols = (
        F.col("at")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    return accounts.select("name", "n", *quantile_cols)


def find_amount_outliers(
    transactions: DataFrame, factor: int = 10, min_transactions: int = 20
) -> DataFrame:
    """Return transactions whose `amount` is over `factor` MADs from the median for their `name`.

    The median absolute deviation (MAD) is reported as `spread`. Accounts with fewer than
    `min_transactions` rows or a zero MAD are skipped. Intermediate medians are scaled by 2 and
    MADs by 4 to avoid precision loss.
    """
    amounts = materialize(transactions.select("seq", "name", "amount"))
    doubled_median = F.col("lower") + F.col("upper")
    medians = middle_values(amounts, "name", "amount").filter(
        F.col("n") >= min_transactions
    )
    deviations = amounts.join(
        materialize(medians.select("name", doubled_median.alias("median_x2"))), "name"
    )
    distance_x2 = F.abs(F.col("amount") + F.col("amount") - F.col("median_x2"))
    deviations = materialize(deviations.withColumn("distance_x2", distance_x2))
    mads = middle_values(deviations, "name", "distance_x2").filter(doubled_median > 0)
    return (
        deviations.join(
            materialize(mads.select("name", doubled_median.alias("spread_x4"))), "name"
        )
        .filter(F.col("distance_x2") * 2 > F.col("spread_x4") * factor)
        .select(
            "seq",
            "name",
            "amount",
            (F.col("median_x2").cast("double") / 2).alias("median_amount"),
            (F.col("spread_x4").cast("double") / 4).alias("spread"),
        )
    )


def key_audit(transactions: DataFrame) -> DataFrame:
    """Return accounts with transactions whose `record_key` is missing or differs from `name`."""
    key, n = F.col("record_key"), F.col("count")
    is_missing = key.isNull() | (key == "")
    is_mismatched = ~is_missing & (key != F.col("name"))
    accounts = (
        transactions.groupBy("name", key)
        .count()
        .groupBy("name")
        .agg(
            F.sum(n).alias("n"),
            F.sum(F.when(is_missing, n).otherwise(0)).alias("unkeyed"),
            F.sum(F.when(is_mismatched, n).otherwise(0)).alias("miskeyed"),
            F.count_if(is_mismatched).alias("other_keys"),
        )
    )
    return accounts.filter(F.col("unkeyed") + F.col("miskeyed") > 0)


def linked_accounts(transactions: DataFrame) -> DataFrame:
    """Group accounts into connected components using `name`-to-`record_key` edges.

    Each account gets its group's smallest name and size. Values that appear only as keys link
    accounts but do not count as accounts. Duplicate rows do not affect the result.
    """
    key = F.nullif(F.col("record_key"), F.lit(""))
    edges = transactions.select(F.col("name").alias("source"), key.alias("target"))
    edges = materialize(edges.distinct())
    account_nodes = materialize(edges.select(F.col("source").alias("node")).distinct())
    members = materialize(
        account_nodes.join(connected_components(edges), "node", "left").select(
            F.col("node").alias("name"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(materialize(groups), "component").drop("component")


def with_preference(transactions: DataFrame, choices: DataFrame) -> DataFrame:
    """Add the user's `color` and `choice_seq` as of `record_ts`, joining on lowercased `name`."""
    events = transactions.withColumn("user_name", F.lower("name"))
    return as_of_join(events, choices, "user_name", "choice").select(
        *transactions.columns,
        F.col("choice.record_value").alias("color"),
        F.col("choice.seq").alias("choice_seq"),
    )


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of names per `log_day` of `record_ts`. Duplicates have no effect."""
    day = utc_date(F.unix_millis("record_ts")).alias("log_day")
    return transactions.groupBy(day).agg(distinct_sketch("name").alias("sketch"))


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active accounts from `daily_account_sketches`."""
    age = F.col("age")
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("log_day", age).alias("log_day"))
        .agg(
            F.max(F.when(age == 0, F.hll_sketch_estimate("sketch"))).alias(
                "day_accounts"
            ),
            distinct_estimate("sketch").alias("week_accounts"),
        )
        .dropna(subset="day_accounts")
    )
