"""Test how session state is stored between micro-batches, using synthetic transactions."""

import random

from tallyflow.domain import transactions
from tallyflow.functions.instants import HOUR_MS
from tallyflow.operators import sessions
from tallyflow.streaming import accounts
from tests.support import (
    deliver,
    feed,
    create_dataframe,
    create_locations,
    numbered,
    collect_sorted_rows,
    transaction,
)


def test_sessions_are_bucketed_into_few_state_store_rows(spark, tmp_path):
    locations = create_locations(tmp_path)
    deliver(
        locations.input,
        numbered(transaction("Ann", 1, hour * HOUR_MS) for hour in range(1, 201)),
    )
    with accounts.session_keeper(spark, locations).live("0 seconds") as (query,):
        query.processAllAvailable()
        n_rows_updated = sum(
            state.numRowsUpdated for state in query.recentProgress[0].stateOperators
        )
    assert n_rows_updated == 3
    assert accounts.session_table(spark, locations).read().count() == 200


def test_sessions_extend_and_merge_across_periods(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sessions, "PERIOD_GAPS", 4)
    locations = create_locations(tmp_path)
    gap_ms = 10
    rng = random.Random(2)
    events = [
        (rng.choice("abcdefgh"), 1, rng.randrange(-300, 300)) for _ in range(1000)
    ]
    rows = numbered(transaction(*event) for event in events)
    batches = rows[:500], rows[480:800], rows[800:830], rows[830:860], rows[850:]
    feed(accounts.session_keeper(spark, locations, gap_ms), *batches)

    expected = []
    for name, _, time_ms in sorted(events):
        start_ms, n = time_ms, 0
        if expected and expected[-1][0] == name and time_ms - expected[-1][2] <= gap_ms:
            _, start_ms, _, n, _ = expected.pop()
        expected.append((name, start_ms, time_ms, n + 1, n + 1))
    assert (
        collect_sorted_rows(accounts.session_table(spark, locations).read()) == expected
    )


def test_account_times_match_validated_transaction_timestamps(spark):
    time_fields = [
        '"time":"2001-01-01T00:00:00Z"',
        '"time":"2001-01-01T00:00:00Z","time":"2002-01-01T00:00:00Z"',
        '"time":"2003-01-01T00:00:00Z","of":{"time":"2004-01-01T00:00:00Z"}',
        '"time": "2005-01-01T00:00:00Z"',
        '"time":"2006-01-01T00:00:00\\u005a"',
        '"time":"soon"',
        '"time":5',
    ]
    records_df = create_dataframe(
        spark, numbered(f'{{"name":"Ann","amount":1,{text}}}' for text in time_fields)
    )
    valid_df = transactions.accepted_transactions(records_df, "name", "time_ms").drop(
        "seq"
    )
    assert collect_sorted_rows(
        transactions.account_times(records_df)
    ) == collect_sorted_rows(valid_df)
