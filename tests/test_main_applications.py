"""Tests for the word, preference and balance applications across restarts, crashes and state loss.

All records and hosts are synthetic, and some payloads are deliberately malformed.
"""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.jobs.publishing import quarantine_log, transaction_log
from tallyflow.sources.broker import Topic
from tallyflow.sources.outputs import KeyedTable, Log
from tallyflow.sources.records import PAYMENT_SCHEMA
from tallyflow.streaming import balances, preferences, words
from tallyflow.streaming.intake import Intake
from tallyflow.streaming.suite import APPLICATION_NAMES, Suite
from tests import samples
from tests.support import (
    deliver,
    feed,
    create_locations,
    ms_to_datetime,
    numbered,
    record,
    collect_sorted_rows,
    transaction,
    with_settings,
)


def changelog(spark, locations):
    return collect_sorted_rows(
        balances.balance_log(spark, locations).read(),
        "seq",
        "record_key",
        "record_value",
    )


def test_only_changed_word_counts_are_published(spark, tmp_path):
    locations = create_locations(tmp_path)
    feed(
        words.word_counter(spark, locations),
        samples.TEXT_LINES[1:],
        samples.TEXT_LINES[:1],
    )
    assert (
        dict(
            collect_sorted_rows(
                words.published_word_counts(spark, locations), "word", "n"
            )
        )
        == samples.WORD_COUNTS
    )
    encoded_count = (2).to_bytes(8, "big")
    second_batch_df = spark.read.parquet(f"{locations.output}/log/version=1")
    assert collect_sorted_rows(second_batch_df) == [
        (b"hello", encoded_count),
        (b"spark", encoded_count),
    ]
    assert collect_sorted_rows(
        Intake(spark, locations).quarantine.read(), "seq", "reason"
    ) == [(6, "null_value")]


def test_color_count_drops_to_zero_after_restart(spark, tmp_path):
    locations = create_locations(tmp_path)
    lines = samples.PREFERENCE_LINES
    stale_records = [record(-1, "bob,red")]
    feed(
        preferences.preference_counter(spark, locations),
        lines[:2],
        lines[2:] + stale_records,
    )
    assert collect_sorted_rows(
        preferences.published_preference_counts(spark, locations)
    ) == [
        ("blue", 2, "0000000000000002"),
        ("green", 2, "0000000000000002"),
        ("red", 0, "0000000000000000"),
    ]


def test_choices_from_before_restart_are_retracted(spark, tmp_path):
    locations = create_locations(tmp_path)
    lines = samples.PREFERENCE_LINES
    feed(preferences.retraction_publisher(spark, locations), lines[:2], lines[2:])
    changes_df = preferences.retraction_log(spark, locations).read().drop("version")
    assert collect_sorted_rows(changes_df) == samples.PREFERENCE_CHANGES


@pytest.mark.parametrize("owner, method", [(Log, "append"), (KeyedTable, "upsert")])
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, owner, method
):
    locations = create_locations(tmp_path)
    application = balances.balance_keeper(spark, locations)
    feed(application, samples.TRANSACTIONS[:1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, method, lambda *_: 1 / 0)
        feed(application, samples.TRANSACTIONS)
    application.catch_up()
    assert changelog(spark, locations) == samples.BALANCE_RECORDS
    accounts_df = balances.account_store(spark, locations).read()
    assert collect_sorted_rows(accounts_df, "name", "n") == [
        ("Ann", 2),
        ("Bo", 1),
        ("Cy", 1),
        ("ann", 1),
    ]
    assert collect_sorted_rows(Intake(spark, locations).statement(accounts_df)) == [
        (8, 5, 3, 4, 5)
    ]


def test_hot_key_balance_accumulates_across_batches(spark, tmp_path, sliced_keys):
    locations = create_locations(tmp_path)
    log = numbered(transaction("hot", 1, 1000 * (seq % 7)) for seq in range(40))
    feed(balances.balance_keeper(spark, locations), log[:15])
    assert collect_sorted_rows(balances.account_store(spark, locations).read()) == [
        ("hot", 15, 15, 6000)
    ]
    feed(balances.balance_keeper(spark, locations), log[15:])
    template = '{{"count":{0},"balance":{0}.0,"time":"1970-01-01T00:00:0{1}Z"}}'
    assert changelog(spark, locations) == [
        (n, "hot", template.format(n + 1, min(n, 6))) for n in range(40)
    ]


def test_each_batch_updates_state_store_once(spark, tmp_path, sliced_keys):
    locations = create_locations(tmp_path)
    log = numbered(transaction("hot", 1) for _ in range(30))
    application = balances.balance_keeper(spark, locations)
    feed(application, log[:10])
    deliver(locations.input, log[10:])
    with application.live("1 second") as (query,):
        query.processAllAvailable()
        state_operators = query.recentProgress[0].stateOperators
    rows_updated = {
        operator.operatorName: operator.numRowsUpdated for operator in state_operators
    }
    assert rows_updated == {"dedupe": 20, "stateStoreSave": 1}


def test_accounts_are_restored_exactly_from_changelog(spark, tmp_path):
    old_locations = create_locations(tmp_path)
    large_amount = "9" * 22 + ".000001"
    old_records = numbered(
        [transaction("Ann", large_amount), transaction("Ann", large_amount), "{"]
    )
    feed(balances.balance_keeper(spark, old_locations), old_records)
    with pytest.raises(ValueError, match="in use"):
        balances.restore_accounts(spark, old_locations)

    new_locations = replace(old_locations, checkpoint=str(tmp_path / "new checkpoint"))
    with pytest.raises(ValueError, match="holds results"):
        balances.balance_keeper(spark, new_locations).catch_up()
    assert collect_sorted_rows(
        balances.restore_accounts(spark, new_locations), "name", "n"
    ) == [("Ann", 2)]
    feed(
        balances.balance_keeper(spark, new_locations),
        [record(9, transaction("Ann", 2)), old_records[0]],
    )

    expected_balance = Decimal("2" + "0" * 22 + ".000002")
    published_df = balances.published_balances(spark, new_locations)
    assert collect_sorted_rows(published_df, "name", "n", "balance", "published") == [
        ("Ann", 3, expected_balance, 3)
    ]
    assert Intake(spark, new_locations).quarantine.read().count() == 1


def test_payment_retries_are_deduplicated_across_batches(spark, tmp_path):
    locations = create_locations(tmp_path)
    application = balances.payment_publisher(spark, locations)
    paid_at = ms_to_datetime(0)
    first_batch = [
        (2, 10, "Ann", 5.0, paid_at),
        (1, 10, "Ann", 1.0, paid_at),
        (3, 11, "Bo", 1.0, None),
    ]
    second_batch = [
        (4, 10, "Ann", 7.0, paid_at),
        (5, 11, "Bo", 1.0, paid_at),
        (6, 12, "Ann", 1.0, paid_at),
    ]
    feed(application, first_batch, second_batch, schema=PAYMENT_SCHEMA)
    published_df = transaction_log(spark, locations.output).read()
    assert collect_sorted_rows(published_df, "payment_id", "seq") == [(10, 1), (12, 6)]
    assert collect_sorted_rows(
        quarantine_log(spark, locations.output).read(), "seq", "reason"
    ) == [(3, "null_time")]


def test_balances_are_published_to_topic_in_order_per_key(spark, tmp_path, sliced_keys):
    sent_messages = []

    class RecordingTopic(Topic):
        def produce(self, messages):
            sent_messages.extend(
                (row.key.decode(), row.value.decode()) for row in messages.collect()
            )

    locations = replace(
        create_locations(tmp_path), publish_to=RecordingTopic("nowhere:0", "accounts")
    )
    hot_key_records = [record(100 + step, transaction("hot", 1)) for step in range(30)]
    with with_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        feed(
            balances.balance_keeper(spark, locations),
            (samples.TRANSACTIONS + hot_key_records)[::-1],
        )
    sorted_by_key = sorted(sent_messages, key=lambda message: message[0])
    assert sorted_by_key[:5] == sorted(
        (key, value) for _, key, value in samples.BALANCE_RECORDS
    )
    hot_key_counts = [json.loads(value)["count"] for _, value in sorted_by_key[5:]]
    assert hot_key_counts == list(range(1, 31))


@pytest.mark.parametrize(
    "name, values, reason",
    [
        ("words", ["fine", None], "null_value"),
        ("preferences", ["ann,yellow", ","], "missing_field"),
        ("balances", ["{}", '{"name":"Ann"}'], "bad_amount"),
    ],
)
def test_strict_mode_fails_before_publishing(spark, tmp_path, name, values, reason):
    locations = create_locations(tmp_path)
    deliver(locations.input, numbered(values))
    with pytest.raises(StreamingQueryException, match=f"seq 1: {reason}"):
        Suite(spark, {name: locations}, strict=True).run_until(
            threading.Event(), "1 second"
        )
    assert not (tmp_path / "output/log/version=0").exists()
    assert not spark.streams.active


def test_suite_shuts_down_gracefully_and_resumes(spark, tmp_path):
    locations_by_app = {
        name: create_locations(tmp_path / name) for name in APPLICATION_NAMES
    }
    logs = (samples.TEXT_LINES, samples.PREFERENCE_LINES, samples.TRANSACTIONS)
    for locations, log in zip(locations_by_app.values(), logs):
        deliver(locations.input, log)
    suite = Suite(spark, locations_by_app)
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(suite.run_until, stop_event, "1 second")
        first_offset_file = tmp_path / "balances/checkpoint/changelog/offsets/0"
        deadline = time.monotonic() + 120
        while not first_offset_file.exists() and time.monotonic() < deadline:
            time.sleep(0.05)
        stop_event.set()
        future.result()
    assert not spark.streams.active
    assert changelog(spark, locations_by_app["balances"]) == samples.BALANCE_RECORDS
    suite.catch_up()
    assert collect_sorted_rows(suite.statement()) == [
        ("balances", 8, 5, 3, 4, 5),
        ("preferences", 13, 6, 7, 3, 4),
        ("words", 7, 6, 1, 5, 9),
    ]
