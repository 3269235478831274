"""Tests for checkpoint mismatches, crash recovery, log compaction and quarantine replay.

All records and hosts are synthetic, and some payloads are intentionally malformed.
"""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyflow.cli import main
from tallyflow.functions.instants import DAY_MS
from tallyflow.operators.upserts import last_records, latest_by_key
from tallyflow.plans import balances as balance_plans
from tallyflow.plans.common import log_path
from tallyflow.sources.broker import Topic, to_messages
from tallyflow.sources.outputs import KeyedTable, Log
from tallyflow.sources.records import PAYMENT_SCHEMA, RECORD_SCHEMA, read_log
from tallyflow.streaming import archive, balances, upserts
from tallyflow.streaming.pairing import CheckpointMismatch
from tallyflow.streaming.state import KeyedState
from tallyflow.streaming.suite import Suite
from tests.folder_topic import FolderTopic
from tests.support import (
    deliver,
    feed,
    create_dataframe,
    create_locations,
    ms_to_datetime,
    numbered,
    record,
    collect_sorted_rows,
    transaction,
)

NON_STRICT_JSON = "{'name':'Ann','amount':0.5,'time':'1970-01-01T00:00:09Z'}"


@pytest.mark.parametrize(
    "name, value",
    [("words", "a"), ("preferences", "ann,red"), ("balances", transaction("Ann", 1))],
)
def test_mismatched_checkpoint_is_rejected_before_any_write(
    spark, tmp_path, name, value
):
    def run_batches(run_locations, *batches):
        feed(Suite(spark, {name: run_locations}).applications[0], *batches)

    locations = create_locations(tmp_path / "own")
    other_locations = create_locations(tmp_path / "other")

    def assert_rejected(run_locations, error_pattern):
        paths_before = sorted(Path(run_locations.output).rglob("*"))
        with pytest.raises(CheckpointMismatch, match=error_pattern):
            Suite(spark, {name: run_locations}).catch_up()
        assert sorted(Path(run_locations.output).rglob("*")) == paths_before

    run_batches(locations, [record(1, value)])
    run_batches(other_locations, [record(1, value)])
    assert_rejected(
        replace(locations, checkpoint=other_locations.checkpoint), "another output"
    )
    assert_rejected(
        replace(locations, output=str(tmp_path / "wiped")), "another output"
    )

    stale_checkpoint = shutil.copytree(locations.checkpoint, tmp_path / "stale")
    (tmp_path / "empty").mkdir()
    run_batches(locations, [record(2, value)])
    for checkpoint in (stale_checkpoint, tmp_path / "empty"):
        assert_rejected(replace(locations, checkpoint=str(checkpoint)), "holds results")


@pytest.mark.parametrize(
    "owner, method", [(KeyedTable, "upsert"), (KeyedState, "update")]
)
def test_recovers_from_crash_in_eighth_of_nine_batches(
    spark, tmp_path, monkeypatch, owner, method
):
    locations = replace(create_locations(tmp_path), batch_bytes=1)
    original_write = getattr(owner, method)
    for seq in range(9):
        new_account_record = record(-1 - seq, transaction(seq, 2))
        deliver(
            locations.input, [record(seq, transaction("Ann", 1)), new_account_record]
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            owner,
            method,
            lambda *args: 1 / 0 if args[2] == 7 else original_write(*args),
        )
        balances.balance_keeper(spark, locations).catch_up()
    balances.balance_keeper(spark, replace(locations, batch_bytes=None)).catch_up()

    expected = [*((str(seq), 1, 2) for seq in range(9)), ("Ann", 9, 9)]
    assert (
        collect_sorted_rows(
            balances.account_store(spark, locations).read(), "name", "n", "balance"
        )
        == expected
    )
    published_df = balances.published_balances(spark, locations)
    assert collect_sorted_rows(published_df, "name", "published", "balance") == expected


@pytest.mark.parametrize(
    "build, value",
    [
        (balances.balance_keeper, lambda key: transaction(key, 1)),
        (upserts.group_counter, str),
    ],
)
def test_rows_processed_per_batch_are_independent_of_state_size(
    spark, tmp_path, build, value
):
    locations = create_locations(tmp_path)
    batch_metrics = []
    with build(spark, locations).live("0 seconds") as (query, *_):
        for step, n_keys in enumerate([100, 100, 10_000, 100]):
            progress_offset = len(query.recentProgress)
            rows = [
                record(step * 10**6 + key, value(key), str(key))
                for key in range(n_keys)
            ]
            deliver(locations.input, rows)
            while not (
                nonempty_batches := [
                    progress
                    for progress in query.recentProgress[progress_offset:]
                    if progress.numInputRows
                ]
            ):
                query.processAllAvailable()
            query.processAllAvailable()
            n_rows_updated = sum(
                state.numRowsUpdated for state in nonempty_batches[0].stateOperators
            )
            batch_metrics.append((nonempty_batches[0].numInputRows, n_rows_updated))
    assert batch_metrics[3] == batch_metrics[1] and 100 <= batch_metrics[3][1] <= 200


def test_deleted_key_stays_deleted_after_repeated_compaction(spark, tmp_path):
    source = str(tmp_path / "input")
    output = str(tmp_path / "output")
    first_batch = [record(1, "red", "a", 0), record(2, "red", "b", 0)]
    for records in (
        first_batch,
        [record(3, None, "a", 1), record(4, "blue", "b", 2 * DAY_MS)],
    ):
        main(["compact", "--input", deliver(source, records), "--output", output])
    assert collect_sorted_rows(read_log(spark, output), "seq") == [(4,)]
    tables = [
        collect_sorted_rows(latest_by_key(read_log(spark, path)))
        for path in (source, output)
    ]
    assert tables == [[("b", "blue", 4)]] * 2

    locations = replace(create_locations(tmp_path / "mirror"), input=output)
    upserts.table_mirror(spark, locations).catch_up()
    assert (
        collect_sorted_rows(upserts.mirrored_table(spark, locations).read())
        == tables[0]
    )


def test_compaction_applies_to_new_readers_without_affecting_existing_readers(
    spark, tmp_path
):
    log = Log(spark, str(tmp_path / "log"), RECORD_SCHEMA)

    def consume_seqs(reader):
        output, checkpoint = (
            str(tmp_path / reader / name) for name in ("output", "checkpoint")
        )
        archive.archiver(spark, {"log": log.folder.path}, output, checkpoint).catch_up()
        return [
            seq
            for (seq,) in collect_sorted_rows(
                archive.read_archive(spark, output), "seq"
            )
        ]

    def get_latest_records(df):
        return last_records(df, "record_ts")

    def append_records(*seq_key_pairs):
        log.append(
            create_dataframe(
                spark, [record(seq, "red", key) for seq, key in seq_key_pairs]
            )
        )

    append_records((1, "a"), (2, "a"), (3, "b"))
    assert consume_seqs("early") == [1, 2, 3]
    append_records((4, "a"))
    log.compact(get_latest_records)
    assert consume_seqs("middle") == [3, 4]

    append_records((5, "b"), (6, "b"))
    with pytest.raises(Exception, match="disk on fire"):
        log.compact(lambda df: df.filter(F.raise_error("disk on fire").isNull()))
    assert collect_sorted_rows(read_log(spark, log.folder.path), "seq") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    log.compact(get_latest_records)
    log.compact(get_latest_records)
    append_records((7, "a"))
    assert consume_seqs("early") == [1, 2, 3, 4, 5, 6, 7]
    assert consume_seqs("middle") == [3, 4, 5, 6, 7]
    assert consume_seqs("late") == [4, 6, 7]


def test_each_repaired_transaction_is_counted_once(spark, tmp_path):
    rows = numbered(
        [
            transaction("Ann", 1),
            NON_STRICT_JSON,
            NON_STRICT_JSON,
            NON_STRICT_JSON.replace("Ann", "Bo"),
            "{",
        ]
    )
    deliver(log_path(str(tmp_path), "bank_transactions"), rows * 2)
    accounts_df = balance_plans.replay_quarantine_stream(spark, str(tmp_path))
    assert collect_sorted_rows(accounts_df) == [
        ("Ann", 3, 2.0, 9000, 2),
        ("Bo", 1, 0.5, 9000, 1),
    ]


@pytest.mark.parametrize("through_topic", [False, True])
def test_quarantine_replay_is_idempotent(spark, tmp_path, through_topic):
    locations = create_locations(tmp_path)
    rows = numbered([NON_STRICT_JSON, "{"])
    if through_topic:
        locations = replace(locations, input=FolderTopic(str(tmp_path), "transactions"))
        locations.input.produce(to_messages(create_dataframe(spark, rows)))
    else:
        deliver(locations.input, rows)
    for _ in range(3):
        balances.balance_keeper(spark, locations).catch_up()
        unrepaired_df = balances.replay_quarantine(spark, locations, locations.input)
        assert collect_sorted_rows(unrepaired_df, "seq", "reason") == [
            (1, "malformed_json")
        ]
    assert collect_sorted_rows(
        balances.balance_log(spark, locations).read(), "seq", "record_key"
    ) == [(0, "Ann")]


def test_cli_routes_payments_through_topics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Topic, "parse", lambda url: FolderTopic(str(tmp_path), url.split("/")[-1])
    )
    deliver(
        tmp_path / "payments", [(1, 1, "Ann", 2.5, ms_to_datetime(0))], PAYMENT_SCHEMA
    )
    for command in (
        "watch payments --input @payments --to kafka://h:1/sent --output @o1 --checkpoint @c1",
        "stream --balances kafka://h:1/sent --balances-to kafka://h:1/kept"
        " --output @o2 --checkpoint @c2",
    ):
        main(command.replace("@", f"{tmp_path}/").split())
    messages_df = FolderTopic(str(tmp_path), "kept").messages(spark).read()
    expected_payload = b'{"count":1,"balance":2.5,"time":"1970-01-01T00:00:00Z"}'
    assert collect_sorted_rows(messages_df, "key", "value") == [
        (b"Ann", expected_payload)
    ]
