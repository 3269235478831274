"""Test additional streaming applications on synthetic records, restarting after each batch."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.domain import balances
from tallyflow.domain.transactions import accepted_transactions
from tallyflow.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS
from tallyflow.sources.outputs import Log
from tallyflow.streaming import accounts, archive, folds, upserts, words
from tests.support import (
    deliver,
    feed,
    create_locations,
    numbered,
    record,
    collect_sorted_rows,
    transaction,
)


def test_stale_record_does_not_restore_deleted_key(spark, tmp_path):
    locations = create_locations(tmp_path)
    first_batch = [record(2, "red", "a"), record(5, None, "b"), record(6, "red", "c")]
    second_batch = [record(7, None, "a"), record(4, "red", "b"), record(1, "blue", "c")]
    feed(upserts.table_mirror(spark, locations), first_batch, second_batch)
    assert collect_sorted_rows(upserts.mirrored_table(spark, locations).read()) == [
        ("c", "red", 6)
    ]


def test_state_is_preserved_when_replaying_already_written_batch(
    spark, tmp_path, monkeypatch
):
    locations = create_locations(tmp_path)
    original_append = Log.append
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Log, "append", lambda *args: original_append(*args) / 0)
        feed(archive.deduplicator(spark, locations), numbered("ab"))
    feed(archive.deduplicator(spark, locations), numbered("abc"))
    deduplicated_df = archive.first_delivery_log(spark, locations).read()
    assert collect_sorted_rows(deduplicated_df, "record_value", "version") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_bulk_duplicates_are_dropped_before_state_store(spark, tmp_path):
    locations = create_locations(tmp_path)
    deliver(locations.input, [record(1, "again")] * 50_000)
    with archive.deduplicator(spark, locations).live("1 second") as (query,):
        query.processAllAvailable()
        (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_tombstone_decrements_count_of_group_absent_from_batch(spark, tmp_path):
    locations = create_locations(tmp_path)
    first_batch = [record(2, "red", "a"), record(3, "red", "b")]
    second_batch = [
        record(4, None, "a"),
        record(1, "outdated", "b"),
        record(5, "unkeyed"),
    ]
    feed(upserts.group_counter(spark, locations), first_batch, second_batch)
    counts_df = upserts.published_group_counts(spark, locations, "color")
    assert collect_sorted_rows(counts_df, "color", "n") == [("outdated", 0), ("red", 1)]


def test_word_reenters_leaderboard_with_cumulative_count(spark, tmp_path):
    locations = create_locations(tmp_path)
    feed(
        words.leaderboard(spark, locations, k=2),
        [record(1, "a a a b b  c")],
        [record(2, "c c")],
    )
    assert collect_sorted_rows(words.leaderboard_table(spark, locations).read()) == [
        (1, "a", 3),
        (2, "c", 3),
    ]


def test_archive_preserves_duplicates_without_reprocessing_input(spark, tmp_path):
    locations = create_locations(tmp_path)
    application = archive.archiver(
        spark, {"lines": locations.input}, locations.output, locations.checkpoint
    )
    assert archive.read_archive(spark, locations.output).isEmpty()
    deliver(
        locations.input, [record(1, "", None, -1)] * 2 + [record(2, None, "", DAY_MS)]
    )
    application.catch_up()
    application.catch_up()
    archived_df = archive.read_archive(spark, locations.output)
    expected = [(1, None, ""), (1, None, ""), (2, "", None)]
    assert (
        collect_sorted_rows(archived_df, "seq", "record_key", "record_value")
        == expected
    )
    assert (tmp_path / "output/log_name=lines/log_day=1969-12-31").is_dir()


def test_late_transaction_updates_only_its_hourly_window(spark, tmp_path):
    locations = create_locations(tmp_path)
    records = numbered(
        [transaction("Ann", 1, -1), transaction("Ann", 2, 0), transaction("Ann", 4, -9)]
    )
    feed(accounts.hourly_totals(spark, locations), records[:2], records)
    table = accounts.hourly_table(spark, locations)
    assert collect_sorted_rows(table.read()) == [
        ("Ann", -HOUR_MS, 2, 5),
        ("Ann", 0, 1, 2),
    ]
    assert spark.read.parquet(table.version_path(1)).count() == 1


def test_late_transaction_merges_two_sessions(spark, tmp_path):
    locations = create_locations(tmp_path)
    gap_ms = 30 * MINUTE_MS
    event_times = [0, 2 * gap_ms, 3 * gap_ms + 1, 9 * gap_ms, gap_ms, 9 * gap_ms - 5]
    records = numbered(transaction("Ann", 1, time_ms) for time_ms in event_times)
    feed(accounts.session_keeper(spark, locations), records[:4], records[3:])
    assert collect_sorted_rows(
        accounts.session_table(spark, locations).read(), "start_ms", "end_ms", "n"
    ) == [
        (0, 2 * gap_ms, 3),
        (3 * gap_ms + 1, 3 * gap_ms + 1, 1),
        (9 * gap_ms - 5, 9 * gap_ms, 2),
    ]


def test_alerts_alternate_and_zero_is_not_overdrawn(spark, tmp_path):
    locations = create_locations(tmp_path)
    records = numbered(transaction("Ann", amount) for amount in (0, -1, -1, 2, -3))
    feed(accounts.overdraft_watch(spark, locations), records[:2], records[1:])
    alerts = collect_sorted_rows(
        accounts.alert_log(spark, locations).read(), "seq", "alert", "balance"
    )
    assert alerts == [(1, "overdrawn", -1), (3, "recovered", 0), (4, "overdrawn", -3)]


def test_keyed_fold_resumes_from_saved_state(spark, tmp_path):
    locations = create_locations(tmp_path)
    fold = balances.no_overdraft_fold()
    records = numbered(transaction("Ann", amount) for amount in (-1, 3, -4, -3, 1))
    transactions_df = accepted_transactions(
        locations.stream(spark), "name", *fold.inputs
    )
    feed(
        folds.build_keyed_fold_app(spark, locations, transactions_df, "name", fold),
        records[:2],
        records[::-1],
    )
    states_df = folds.fold_log(spark, locations, transactions_df, "name", fold).read()
    assert collect_sorted_rows(states_df) == [("Ann", 1, 1, 3, 0), ("Ann", 3, 2, 1, 1)]


def test_accounts_are_regrouped_when_user_color_changes(spark, tmp_path):
    locations = create_locations(tmp_path)
    preferences_dir = deliver(
        tmp_path / "lines", [record(5, "ann,red"), record(6, "nobody,green")]
    )
    application = accounts.color_totals(spark, locations, preferences_dir)
    feed(application, numbered(map(transaction, ("Ann", "ANN", "Bo"), (1, 2, 4))))
    deliver(preferences_dir, [record(7, "Ann,blue"), record(1, "ann,green")])
    application.catch_up()
    log = accounts.color_total_log(spark, locations)
    assert collect_sorted_rows(log.read_version(0)) == [
        ("none", 1, 1, 4),
        ("red", 2, 2, 3),
    ]
    assert collect_sorted_rows(log.read_version(1)) == [
        ("blue", 2, 2, 3),
        ("red", 0, 0, 0),
    ]
