"""Batch jobs from files to files. All payloads here are made up, some of them broken on purpose."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from tallyflow.domain.preferences import LineFormat
from tallyflow.functions.instants import DAY_MS
from tallyflow.jobs import backfills, merges, publishing
from tallyflow.operators.screening import FatalRecordError
from tallyflow.sources.outputs import read_table
from tallyflow.sources.records import PAYMENT_SCHEMA, WIRE_RECORD_SCHEMA
from tests.samples import (
    PREFERENCE_CHANGES,
    PREFERENCE_LINES,
    TEXT_LINES,
    TRANSACTIONS,
    WORD_COUNTS,
)
from tests.support import (
    SENT_MS,
    deliver,
    ms_to_datetime,
    numbered,
    record,
    collect_sorted_rows,
    transaction,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_rejection_reasons(spark, path):
    return collect_sorted_rows(read_table(spark, path), "seq", "reason")


def test_rerun_overwrites_word_counts(spark, tmp_path, output):
    source = deliver(tmp_path / "input", TEXT_LINES)
    assert (
        dict(collect_sorted_rows(backfills.word_counts(spark, source, output)))
        == WORD_COUNTS
    )
    deliver(source, [record(99, "SPARK")])
    backfills.word_counts(spark, source, output)
    assert dict(
        collect_sorted_rows(read_table(spark, f"{output}/table"))
    ) == WORD_COUNTS | {"spark": 3}
    assert read_rejection_reasons(spark, f"{output}/quarantine") == [(6, "null_value")]


def test_counts_preferences_and_quarantines_invalid_lines(spark, tmp_path, output):
    source = deliver(tmp_path / "input", PREFERENCE_LINES)
    counts_df = backfills.preference_counts(spark, source, output)
    assert collect_sorted_rows(counts_df) == [("blue", 2), ("green", 2), ("red", 0)]
    assert read_rejection_reasons(spark, f"{output}/quarantine") == [
        (3, "color_not_allowed"),
        (4, "no_comma"),
        (5, "color_not_allowed"),
        (9, "color_not_allowed"),
        (10, "missing_field"),
        (11, "missing_field"),
        (12, "null_value"),
    ]


def test_delimiter_and_colors_are_configurable(spark, tmp_path, output):
    source = deliver(tmp_path / "input", numbered(["a,b|teal", "c|red", "d,teal"]))
    line_format = LineFormat("|", ["Teal"])
    users_df = backfills.current_preferences(
        spark, source, output, line_format=line_format
    )
    assert collect_sorted_rows(users_df) == [("a,b", "teal", 0, 1)]


def test_repeated_choice_emits_retraction_and_addition(spark, tmp_path, output):
    source = deliver(tmp_path / "input", PREFERENCE_LINES)
    assert (
        collect_sorted_rows(backfills.preference_changelog(spark, source, output))
        == PREFERENCE_CHANGES
    )


def test_each_transaction_is_either_parsed_or_quarantined(spark, tmp_path, output):
    expected_reasons = {
        '{"name":7,"amount":"1e-2","time":false}': None,
        None: "null_value",
        "": "malformed_json",
        "[1]": "malformed_json",
        '{"name":': "malformed_json",
        "{}": "no_name",
        '{"name":""}': "no_name",
        '{"name":null}': "bad_name",
        '{"name":["Ann"]}': "bad_name",
        '{"name":"Ann"}': "bad_amount",
        '{"name":"Ann","amount":true}': "bad_amount",
        '{"name":"Ann","amount":1e22}': "bad_amount",
        '{"name":"Ann","amount":1}': "missing_time",
        '{"name":"Ann","amount":1,"time":{}}': "missing_time",
    }
    source = deliver(tmp_path / "input", numbered(expected_reasons) * 2)
    typed_df = backfills.typed_transactions(spark, source, output)
    assert collect_sorted_rows(typed_df) == [(0, "7", Decimal("0.01"), SENT_MS, False)]
    quarantined = collect_sorted_rows(read_table(spark, f"{output}/quarantine"))
    assert quarantined == [
        (*raw, expected_reasons[raw[2]]) for raw in numbered(expected_reasons)[1:]
    ]


def test_balances_include_late_and_very_old_transactions(spark, tmp_path, output):
    source = deliver(tmp_path / "input", TRANSACTIONS * 2)
    assert collect_sorted_rows(
        backfills.account_balances(spark, source, output, strict=True)
    ) == [
        ("Ann", 2, Decimal("3.75"), 1_704_067_202_123),
        ("Bo", 1, Decimal("-0.125"), 0),
        ("Cy", 1, 1, SENT_MS),
        ("ann", 1, 4, 1_704_067_203_000),
    ]


def test_statements_are_partitioned_by_event_day(spark, tmp_path, output):
    log = numbered(
        transaction("Ann", *row) for row in [(5, DAY_MS), (-2, DAY_MS), (-1, -1)]
    )
    statements_df = backfills.daily_statements(
        spark, deliver(tmp_path / "input", log), output
    )
    assert collect_sorted_rows(statements_df) == [
        ("Ann", date(1969, 12, 31), 1, 0, 1, -1),
        ("Ann", date(1970, 1, 2), 2, 5, 2, 2),
    ]
    assert (tmp_path / "output/table/version=0/event_day=1969-12-31").is_dir()


@pytest.mark.parametrize(
    "job, values, reason",
    [
        (backfills.word_counts, ["", None, None], "null_value"),
        (backfills.preference_counts, ["no comma", "ann,", None], "missing_field"),
        (backfills.account_balances, [None, "{", '{"name":null}'], "malformed_json"),
    ],
)
def test_strict_mode_reports_first_fatal_record(
    spark, tmp_path, output, job, values, reason
):
    with pytest.raises(FatalRecordError, match=f"seq 1: {reason}"):
        job(spark, deliver(tmp_path / "input", numbered(values)), output, strict=True)
    assert not (tmp_path / "output").exists()


def test_payments_are_published_exactly_once(spark, tmp_path, output, monkeypatch):
    attempts = [
        (1, 10, 'A "B"', 2.675, ms_to_datetime(1500.9)),
        (2, 10, "retry", 9.0, ms_to_datetime(0)),
        (3, 11, "Bo", math.nan, ms_to_datetime(0)),
        (4, 12, "", -0.001, ms_to_datetime(-1000)),
    ]
    source = deliver(tmp_path / "input", attempts, PAYMENT_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publishing.payments, "encode_payments", lambda _: 1 / 0)
        publishing.publish_payments(spark, source, output)
    publishing.publish_payments(spark, source, output)
    later_attempts = [
        (5, 11, "Bo", 1.0, ms_to_datetime(0)),
        (6, 13, "Cy", 1.25e7, ms_to_datetime(0)),
        attempts[1],
    ]
    publishing.publish_payments(
        spark, deliver(tmp_path / "later", later_attempts, PAYMENT_SCHEMA), output
    )
    published_df = publishing.publish_payments(spark, source, output)
    assert collect_sorted_rows(
        published_df, "payment_id", "record_key", "record_value"
    ) == [
        (
            10,
            'A "B"',
            r'{"name":"A \"B\"","amount":2.67,"time":"1970-01-01T00:00:01.500Z"}',
        ),
        (12, "", '{"name":"","amount":-0.0,"time":"1969-12-31T23:59:59Z"}'),
        (13, "Cy", '{"name":"Cy","amount":1.25E7,"time":"1970-01-01T00:00:00Z"}'),
    ]
    quarantined_df = publishing.quarantine_log(spark, output).read()
    assert collect_sorted_rows(quarantined_df, "payment_id", "reason") == [
        (11, "amount_not_finite")
    ]


def test_overlapping_transaction_loads_are_deduplicated(spark, tmp_path, output):
    def encode_balance(count, amount):
        return json.dumps(
            {"count": count, "balance": amount, "time": "1969-01-01T00:00:00Z"}
        )

    prior_records = [
        record(1, encode_balance(3, 1.0000005), "Ann"),
        record(2, '{"count":4', "Ann"),
        record(3, encode_balance(9, 9), "Bo"),
        record(4, None, "Bo"),
        record(5, encode_balance(1, 2), "Cy"),
    ]
    bootstrap_path = deliver(tmp_path / "prior", prior_records)
    merges.take_over_balances(spark, bootstrap_path, output)
    source = deliver(
        tmp_path / "input", [record(7, transaction("Ann", 1, 5)), record(8, "{")]
    )
    merges.merge_transactions(spark, source, output)
    deliver(source, [record(2, transaction("Bo", -1, 6))])
    merges.merge_transactions(spark, source, output)
    merges.take_over_balances(spark, bootstrap_path, output)
    merges.merge_transactions(spark, source, output)

    table = merges.balance_table(spark, output)
    assert table.next_version() == 3
    assert collect_sorted_rows(table.read()) == [
        ("Ann", 4, Decimal("2.000001"), 5, "updated"),
        ("Bo", 1, -1, 6, "inserted"),
        ("Cy", 1, 2, 0, "kept"),
    ]
    assert read_rejection_reasons(spark, f"{output}/opening_quarantine") == [
        (2, "invalid")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine"), "seq") == [
        (8,)
    ]


def test_word_counts_are_bootstrapped_from_wire_records(spark, tmp_path, output):
    def make_record(seq, key, n, topic="words"):
        value = n.to_bytes(8, "big", signed=True) if isinstance(n, int) else n
        return seq, topic, key, value, ms_to_datetime(0)

    prior_records = [
        make_record(1, b"a", -5),
        make_record(2, b"a", bytes(4)),
        make_record(3, b"\xff", 1),
        make_record(4, b"A", 0),
    ]
    prior_records += [
        make_record(5, b"b", 2),
        make_record(6, b"b", None),
        make_record(7, b"red", 1, "colors"),
    ]
    bootstrap_path = deliver(tmp_path / "prior", prior_records, WIRE_RECORD_SCHEMA)
    merges.take_over_word_counts(spark, bootstrap_path, output)
    source = deliver(tmp_path / "input", numbered(["A b a"]))
    for _ in range(2):
        merges.merge_lines(spark, source, output)
    merged = collect_sorted_rows(merges.word_table(spark, output).read())
    assert merged == [("A", 0, "kept"), ("a", -3, "updated"), ("b", 1, "inserted")]
    assert read_rejection_reasons(spark, f"{output}/opening_quarantine") == [
        (2, "bad_value"),
        (3, "bad_key"),
    ]

    merges.merge_lines(spark, source, str(tmp_path / "started"))
    with pytest.raises(ValueError, match="without opening values"):
        merges.take_over_word_counts(spark, bootstrap_path, str(tmp_path / "started"))
