"""Tests for record, upsert, graph and sketch operators on small synthetic logs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.instants import DAY_MS
from tallyflow.operators import aggregates, graph, records, sketches, upserts
from tallyflow.operators.dedupe import keep_first_attempts
from tallyflow.sources.records import PAYMENT_SCHEMA
from tests import model
from tests.support import (
    create_dataframe,
    ms_to_datetime,
    numbered,
    record,
    collect_sorted_rows,
)

EDGES_SCHEMA = "source STRING, target STRING"

UPDATES = [
    record(1, "red", "a", 0),
    record(2, "blue", "b", 0),
    record(3, None, "a", DAY_MS - 1),
    record(4, "pink", None, 2 * DAY_MS),
    record(5, "blue", "b", 50),
    record(6, "green", "b", 20),
    record(2, "blue", "b", 0),
    record(7, None, "never there", DAY_MS),
    record(8, "", "", 0),
    record(9, None, "", 30),
    record(10, "", "", 40),
    record(11, "green", "B", 30),
]


def test_filter_not_is_the_complement_of_filter(spark):
    lines_df = create_dataframe(spark, numbered(["a,b", "ab", None]))
    has_comma = F.col("record_value").contains(",")
    assert collect_sorted_rows(records.filter_records(lines_df, has_comma), "seq") == [
        (0,)
    ]
    assert collect_sorted_rows(records.filter_not(lines_df, has_comma), "seq") == [
        (1,),
        (2,),
    ]


def test_count_by_key_skips_null_keys_and_values(spark):
    log_df = create_dataframe(
        spark,
        [record(1, "", ""), record(2, None, "a"), record(3, "x"), record(4, "", "")],
    )
    assert collect_sorted_rows(aggregates.count_by_key(log_df)) == [("", 2)]


def test_heavy_key_threshold_is_inclusive(spark):
    keys_df = create_dataframe(
        spark, [("a",)] * 5 + [("b",)] * 2 + [("c",)], "key STRING"
    )
    assert collect_sorted_rows(aggregates.heavy_keys(keys_df, "key", 4)) == [
        ("a", 5, 0.625),
        ("b", 2, 0.25),
    ]


def test_deduplication_keeps_first_attempt_including_null_fields(spark):
    attempts = [
        (9, 1, "Ann", 2.0, ms_to_datetime(5)),
        (3, 1, None, 1.0, None),
        (4, 2, None, 1.0, None),
    ]
    deduplicated_df = keep_first_attempts(
        create_dataframe(spark, attempts, PAYMENT_SCHEMA), "payment_id"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, 3, None, 1.0, None, 2),
        (2, 4, None, 1.0, None, 1),
    ]


def test_latest_by_key_keeps_latest_value_and_applies_tombstones(spark):
    latest_df = upserts.latest_by_key(create_dataframe(spark, UPDATES))
    assert collect_sorted_rows(latest_df) == [
        ("", "", 10),
        ("B", "green", 11),
        ("b", "green", 6),
    ]
    assert collect_sorted_rows(upserts.latest_by_key(latest_df)) == collect_sorted_rows(
        latest_df
    )


def test_emptied_groups_are_retained_with_zero_count(spark):
    sizes_df = upserts.count_keys_by_value(create_dataframe(spark, UPDATES))
    assert collect_sorted_rows(sizes_df) == [
        ("", 1),
        ("blue", 0),
        ("green", 2),
        ("red", 0),
    ]


def test_compaction_retains_tombstones_for_exactly_one_day(spark):
    log_df = create_dataframe(spark, UPDATES)
    compacted_df = upserts.compact_log(log_df)
    assert compacted_df.columns == log_df.columns
    assert collect_sorted_rows(compacted_df, "seq") == [(6,), (7,), (10,), (11,)]


def test_history_merges_repeated_values_and_opens_new_interval_after_delete(
    spark, either_slicing
):
    log = UPDATES + [record(20 + step, "xy"[step // 4], "hot") for step in range(8)]
    assert collect_sorted_rows(upserts.table_history(create_dataframe(spark, log))) == [
        ("", 8, 9, ""),
        ("", 10, None, ""),
        ("B", 11, None, "green"),
        ("a", 1, 3, "red"),
        ("b", 2, 6, "blue"),
        ("b", 6, None, "green"),
        ("hot", 20, 24, "x"),
        ("hot", 24, None, "y"),
    ]


def test_table_diff_returns_only_net_changes(spark):
    assert collect_sorted_rows(
        upserts.table_diff(create_dataframe(spark, UPDATES), since=ms_to_datetime(20))
    ) == [
        ("B", "insert", None, "green"),
        ("a", "delete", "red", None),
        ("b", "update", "blue", "green"),
    ]


def test_running_group_sizes_track_retractions_and_additions(spark, either_slicing):
    rng = random.Random(6)
    log = [
        record(seq, rng.choice(["x", "y", None]), rng.choice("aaabcd"))
        for seq in range(90)
    ]
    current_values = {}
    sizes = Counter()
    expected = []
    for seq, key, value, _ in log:
        for delta, group in ((-1, current_values.get(key)), (1, value)):
            if group is not None:
                sizes[group] += delta
                expected.append((seq, delta, group, sizes[group]))
        current_values[key] = value
    deltas_df = spark.createDataFrame(
        upserts.retractions(create_dataframe(spark, log)).toArrow()
    )
    assert collect_sorted_rows(upserts.running_group_sizes(deltas_df)) == expected


def test_connected_components_handle_chains_stars_and_degenerate_edges(
    spark, either_slicing
):
    edges = [(f"c{step}", f"c{step + 1}") for step in range(200)]
    edges += [("hub", f"s{spoke}") for spoke in range(50)] + [
        ("x", "y"),
        ("y", "x"),
        ("", "z"),
    ]
    edges_df = create_dataframe(
        spark, [*edges, ("loop", "loop"), ("half", None)], EDGES_SCHEMA
    )
    labels = dict(collect_sorted_rows(graph.connected_components(edges_df)))
    assert model.connected_components(labels.items()) == model.connected_components(
        edges
    )
    assert len(set(labels.values())) == 4


def test_page_rank_weights_repeated_edges(spark, either_slicing):
    edges = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"), ("d", "e"), ("f", "f")]
    edges += [("a", f"spoke{index}") for index in range(20)]
    ranked = collect_sorted_rows(
        graph.weighted_page_rank(
            create_dataframe(spark, edges, EDGES_SCHEMA), iterations=3
        )
    )
    weighted_degrees, scores = model.page_rank(edges, iterations=3)
    assert ranked == [
        (node, weighted_degrees[node], pytest.approx(scores[node]))
        for node in sorted(scores)
    ]


def test_graph_operators_handle_empty_input(spark):
    edges_df = create_dataframe(spark, [], EDGES_SCHEMA)
    assert graph.connected_components(edges_df).isEmpty()
    assert graph.weighted_page_rank(edges_df, iterations=1).isEmpty()


def test_frequent_item_estimates_stay_within_error_bounds(spark):
    capacity, exact_counts, summary = 10, Counter(), []
    for batch in range(4):
        # 'steady' is frequent overall but never a top item within a single batch.
        counts = {f"burst{batch}-{index}": 4 + index % 3 for index in range(8)} | {
            "steady": 3
        }
        counts |= {f"rare{batch}-{index}": 1 for index in range(9)} | {"common": 30}
        exact_counts.update(counts)
        previous_df = create_dataframe(spark, summary, sketches.FREQUENT_ITEMS_SCHEMA)
        batch_df = create_dataframe(spark, counts.items(), "item STRING, n BIGINT")
        summary = collect_sorted_rows(
            sketches.merge_frequent_items(previous_df, batch_df, capacity)
        )
        estimates = {item: estimate for item, estimate, _ in summary}
        assert len(summary) <= capacity
        assert {total for *_, total in summary} == {exact_counts.total()}
        for item, n in exact_counts.items():
            assert 0 <= n - estimates.get(item, 0) <= exact_counts.total() / capacity
