"""Tests for order-dependent operators against plain Python, with and without hot key splitting."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.asof import as_of_join
from tallyflow.operators.fold import Fold, fold_by_key
from tallyflow.operators.medians import middle_values
from tallyflow.operators.ordered import KeyOrder
from tallyflow.session import HOT_KEY_SETTING
from tests.support import (
    create_dataframe,
    ms_to_datetime,
    record,
    collect_sorted_rows,
    with_settings,
)

VALUES_SCHEMA = "seq BIGINT, key STRING, value BIGINT"


def generate_skewed_rows(count=300):
    """Return randomly ordered rows with unevenly spaced seq values; about half share one key."""
    rng = random.Random(4)
    seqs = {-(2**63), 2**63 - 1, *range(2**60, 2**60 + 40)}
    while len(seqs) < count:
        seqs.add(rng.randrange(-10, 10 ** rng.randint(1, 12)))
    keys = ["hot"] * 5 + ["warm", "", None]
    rows = [
        (
            seq,
            rng.choice(keys + [f"cold{seq % 30}"] * 2),
            rng.choice([None, *range(-4, 9)]),
        )
        for seq in sorted(seqs)
    ]
    return rng.sample(rows, count)


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for seq, key, value in sorted(rows):
        groups[key].append((seq, value))
    return groups


def test_running_sums_and_maxima(spark, either_slicing):
    rows = generate_skewed_rows()
    value_col = F.col("value")
    order = KeyOrder(create_dataframe(spark, rows, VALUES_SCHEMA), "key", "seq")
    result_df = order.running(sums={"total": value_col}, maxima={"peak": value_col})
    expected = []
    for group in group_rows_by_key(rows).values():
        seen = []
        for seq, value in group:
            seen += [] if value is None else [value]
            expected.append((seq, sum(seen) if seen else None, max(seen, default=None)))
    assert collect_sorted_rows(result_df, "seq", "total", "peak") == sorted(expected)


def test_lag_and_lead_values(spark, either_slicing):
    rows = generate_skewed_rows()
    value_col = F.col("value")
    order = KeyOrder(create_dataframe(spark, rows, VALUES_SCHEMA), "key", "seq")
    result_df = order.over(order.previous(before=value_col)).following(after=value_col)
    expected = []
    for group in group_rows_by_key(rows).values():
        seqs, values = zip(*group)
        expected += zip(seqs, (None, *values), (*values[1:], None))
    assert collect_sorted_rows(result_df, "seq", "before", "after") == sorted(expected)


@pytest.mark.parametrize("order", [("id",), ("stuck_clock", "id")])
def test_hot_key_is_split_across_partitions(spark, order):
    df = spark.range(40_000).withColumns(
        {"key": F.lit("only"), "stuck_clock": F.lit(7)}
    )
    settings = {
        HOT_KEY_SETTING: 4000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with with_settings(spark, settings):
        numbered_df = KeyOrder(df, "key", *order).running(sums={"n": F.lit(1)})
        result = collect_sorted_rows(
            numbered_df.select("id", "n", F.spark_partition_id())
        )
    assert all(n == index + 1 for index, n, _ in result)
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 10_000


@pytest.mark.parametrize("leg_rows", [1000, 50])
def test_fold_applies_rows_in_seq_order_from_initial_state(spark, leg_rows):
    def update_state(state, row):
        return F.struct(
            F.pmod(2 * state["code"] + F.zeroifnull(row["value"]), 9973).alias("code")
        )

    rows = generate_skewed_rows()
    fold = Fold(("value",), F.struct(F.lit(1).cast("long").alias("code")), update_state)
    initial_state_df = create_dataframe(
        spark, [("hot", 77), ("absent", 5)], "key STRING, code BIGINT"
    )
    result_df = fold_by_key(
        create_dataframe(spark, rows, VALUES_SCHEMA),
        "key",
        fold,
        initial_state_df,
        leg_rows,
    )
    expected = {"hot": 77}
    for _, key, value in sorted(rows):
        expected[key] = (2 * expected.get(key, 1) + (value or 0)) % 9973
    del expected[None]
    assert collect_sorted_rows(result_df) == sorted(expected.items())


def test_folding_in_more_chunks_adds_few_spark_jobs(spark):
    initial_state = F.struct(F.lit(0).cast("long").alias("last"))
    fold = Fold(
        ("value",), initial_state, lambda _, row: F.struct(row["value"].alias("last"))
    )
    df = spark.range(200).selectExpr("id AS seq", "'hot' AS key", "id AS value")

    def count_jobs(chunk_size):
        job_group = f"fold in legs of {chunk_size}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        assert collect_sorted_rows(
            fold_by_key(df, "key", fold, leg_rows=chunk_size)
        ) == [("hot", 199)]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(chunk_size=10) <= count_jobs(chunk_size=100) + 4


def test_middle_values_match_low_and_high_medians(spark, either_slicing):
    rows = [row for row in generate_skewed_rows() if row[1] is not None]
    groups = defaultdict(list)
    for _, key, value in rows:
        if value is not None:
            groups[key].append(value)
    assert collect_sorted_rows(
        middle_values(create_dataframe(spark, rows, VALUES_SCHEMA), "key", "value")
    ) == sorted(
        (
            key,
            statistics.median_low(values),
            statistics.median_high(values),
            len(values),
        )
        for key, values in groups.items()
    )


def test_as_of_join_matches_highest_seq_at_or_before_event_time(spark, either_slicing):
    rng = random.Random(5)

    def sample_time_ms():
        return rng.choice([10, 10, 10.001, rng.randrange(30)])

    updates = [
        record(seq, f"v{seq}", rng.choice(["a", "b", None]), sample_time_ms())
        for seq in range(40)
    ]
    events = [
        (seq, rng.choice(["a", "a", "b", "c", None]), ms_to_datetime(sample_time_ms()))
        for seq in range(200)
    ]
    events_df = create_dataframe(
        spark, events, "seq BIGINT, user STRING, record_ts TIMESTAMP"
    )
    result_df = as_of_join(events_df, create_dataframe(spark, updates), "user", "held")
    expected = []
    for seq, user, event_ts in events:
        matching_seqs = [
            update_seq
            for update_seq, key, _, update_ts in updates
            if user and key == user and update_ts <= event_ts
        ]
        expected.append((seq, f"v{max(matching_seqs)}" if matching_seqs else None))
    assert collect_sorted_rows(result_df, "seq", "held.record_value") == expected
