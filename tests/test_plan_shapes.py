"""Tests for the physical plan properties that the main jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyflow.domain import balances, preferences, transactions, words
from tallyflow.jobs import merges
from tallyflow.operators import upserts
from tallyflow.operators.screening import filter_rejected
from tallyflow.plans.common import load
from tallyflow.sources import outputs
from tallyflow.sources.records import ensure_min_partitions
from tests.support import deliver, record, collect_sorted_rows, with_settings


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def results(spark, sample_dir):
    lines_df = preferences.screen_lines(load(spark, sample_dir, "color_lines"))
    records_df = load(spark, sample_dir, "bank_transactions")
    return {
        "words": words.count_words(
            words.tokenize(load(spark, sample_dir, "text_lines"))
        ),
        "preferences": upserts.count_keys_by_value(
            preferences.extract_choices(lines_df)
        ),
        "balances": balances.account_balances(
            transactions.accepted_transactions(records_df, *balances.INPUT_COLUMNS)
        ),
    }


@pytest.mark.parametrize(
    "name, shuffles", [("words", 1), ("preferences", 2), ("balances", 2)]
)
def test_every_shuffle_follows_a_partial_aggregate(explain, results, name, shuffles):
    plan = explain(results[name])
    assert plan.count("Exchange") == shuffles
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*Aggregate", plan)) == shuffles
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert "record_key:" not in plan


def test_filters_do_not_reparse_payload(explain, results):
    assert (
        explain(results["balances"].where(F.col("name") != "Ann")).count("from_json")
        == 1
    )


def test_null_line_filter_is_pushed_down_to_scan(spark, sample_dir, explain):
    rejected_df = filter_rejected(
        words.screen_lines(load(spark, sample_dir, "text_lines"))
    )
    assert "PushedFilters: [IsNull(record_value)]" in explain(rejected_df)


def test_daily_top_words_are_limited_before_shuffle(spark, sample_dir, explain):
    plan = explain(words.trending(load(spark, sample_dir, "text_lines")))
    assert re.search(
        r"Exchange hashpartitioning\(log_day.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    records_df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism).toDF(
        "seq"
    )
    assert ensure_min_partitions(records_df) is records_df


def test_lookup_broadcasts_keys_only_within_limit(
    spark, tmp_path, explain, monkeypatch
):
    monkeypatch.setattr(outputs, "BROADCAST_KEYS", 3)
    table = outputs.KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.upsert(spark.range(5), version=0)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        at_limit_plan, over_limit_plan = (
            explain(
                table.lookup(
                    spark.range(99).selectExpr(f"id % {num_keys} AS id"), 1, at_most=99
                )
            )
            for num_keys in (3, 4)
        )
    assert "Broadcast" in at_limit_plan and "hashpartitioning" not in at_limit_plan
    assert "Broadcast" not in over_limit_plan


def test_anti_join_reads_only_receipts_in_batch_seq_range(spark, tmp_path, explain):
    table = outputs.KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.upsert(spark.range(5), version=0, receipt=spark.range(100).toDF("seq"))
    unprocessed_df = outputs.anti_join_by_id(
        spark.range(98, 102).toDF("seq"), table.receipts(), "seq"
    )
    assert "GreaterThanOrEqual(seq,98), LessThanOrEqual(seq,101)" in explain(
        unprocessed_df
    )
    assert collect_sorted_rows(unprocessed_df) == [(100,), (101,)]


def test_small_incremental_load_does_not_shuffle_full_table(
    spark, tmp_path, explain, monkeypatch
):
    output = str(tmp_path / "output")
    captured_dfs = []
    sources = [deliver(tmp_path / str(seq), [record(seq, "a b")]) for seq in range(3)]
    for source in sources[:2]:
        merges.merge_lines(spark, source, output)
    monkeypatch.setattr(
        outputs.KeyedTable, "upsert", lambda *args, **_: captured_dfs.append(args[1])
    )
    merges.merge_lines(spark, sources[2], output)
    shuffle_free_pattern = (
        r"BroadcastHashJoin.*LeftSemi.*\n((?!.*Exchange).*\n)*.*FileScan.*is_deleted"
    )
    assert re.search(shuffle_free_pattern, explain(captured_dfs[0]))
