"""Edge case tests for the reports, using small synthetic datasets."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tallyflow.domain import accounts, balances, preferences, transactions, words
from tallyflow.domain.transactions import accepted_transactions
from tallyflow.functions.instants import DAY_MS
from tallyflow.functions.numbers import MONEY
from tallyflow.operators.fold import fold_by_key
from tallyflow.plans.common import log_path
from tallyflow.plans.transactions import repair_transactions
from tests.support import (
    deliver,
    create_dataframe,
    numbered,
    record,
    collect_sorted_rows,
    transaction,
)


def epoch_day_to_date(epoch_day):
    return date(1970, 1, 1 + epoch_day)


def test_bigrams_skip_empty_tokens_and_do_not_span_lines(spark):
    lines_df = create_dataframe(spark, numbered([" A  a b ", "b", None, "", "c a"]))
    expected = [("a", "a", 1, 0.5), ("a", "b", 1, 0.5), ("c", "a", 1, 1.0)]
    assert collect_sorted_rows(words.count_bigrams(lines_df)) == expected


def test_growth_is_relative_to_previous_calendar_day(spark):
    text_by_day = {0: "a a b", 1: "a b b b", 3: "a"}
    lines_df = create_dataframe(
        spark, [record(n, text, None, n * DAY_MS) for n, text in text_by_day.items()]
    )
    assert collect_sorted_rows(
        words.trending(lines_df, per_day=1), "log_day", "word", "n_before", "growth"
    ) == [
        (epoch_day_to_date(0), "a", 0, 3.0),
        (epoch_day_to_date(1), "b", 1, 2.0),
        (epoch_day_to_date(3), "a", 0, 2.0),
    ]


def test_daily_vocabularies_merge_over_date_range(spark):
    lines = [
        record(n, text, None, n * DAY_MS)
        for n, text in enumerate(["x y", " a b", "b c"])
    ]
    daily_df = words.daily_vocabularies(create_dataframe(spark, lines))
    assert collect_sorted_rows(
        words.vocabulary_between(daily_df, epoch_day_to_date(1), epoch_day_to_date(2))
    ) == [(5, 4)]
    assert collect_sorted_rows(words.vocabulary_by_span(daily_df.limit(0))) == [
        ("all", 0, 0)
    ]


def test_clock_skew_does_not_revert_latest_choice(spark):
    choices = [record(2, "red", "ann", 0), record(1, "blue", "ann", 2 * DAY_MS)]
    counts = collect_sorted_rows(
        preferences.daily_counts(create_dataframe(spark, choices))
    )
    expected_counts = [("blue", 0), ("green", 0), ("red", 1)]
    assert counts == [
        (epoch_day_to_date(n), *count) for n in (0, 2) for count in expected_counts
    ]


def test_amount_exactly_at_outlier_threshold_is_not_flagged(spark, either_slicing):
    base, unit = Decimal(10**21), Decimal("0.000001")
    offsets = [0] * 10 + [2] * 10 + [11, -10]
    amounts = [("Ann", base + offset * unit) for offset in offsets]
    amounts += [("few", Decimal(offset)) for offset in offsets[3:]]
    amounts += [("flat", Decimal(offset)) for offset in [0] * 20 + [99]]
    rows = [(seq, *pair) for seq, pair in enumerate(amounts)]
    outliers_df = accounts.find_amount_outliers(
        create_dataframe(spark, rows, f"seq LONG, name STRING, amount {MONEY}")
    )
    assert collect_sorted_rows(outliers_df, "seq", "spread") == [(21, 1e-6)]


def test_doubles_are_summed_in_log_order_and_invalid_time_resets_timestamp(spark):
    rows = [
        record(3, '{"name":"Ann","amount":-1e16,"time":"soon"}', sent_ms=-7),
        record(1, transaction("Ann", 1e16, 9)),
        record(2, transaction("Ann", 1, 5)),
    ]
    fold = balances.floating_point_fold()
    valid_df = accepted_transactions(
        create_dataframe(spark, rows), "name", *fold.inputs
    )
    assert collect_sorted_rows(fold_by_key(valid_df, "name", fold)) == [
        ("Ann", 3, 0.0, -7)
    ]


def test_audit_skips_invalid_records_and_resets_after_tombstone(spark, either_slicing):
    def encode_balance(count, second=5):
        return json.dumps(
            {"count": count, "balance": 0, "time": f"2025-01-01T00:00:0{second}Z"}
        )

    values = [
        encode_balance(7),
        encode_balance(None),
        encode_balance(8, 4),
        encode_balance(8),
        encode_balance(10),
        encode_balance(1),
    ]
    values += [None, encode_balance(2**63 - 1), encode_balance(2**63 - 1)]
    changelog_df = create_dataframe(
        spark, [record(seq, value, "Ann") for seq, value in enumerate(values)] * 2
    )
    findings_df = balances.audit_changelog(balances.validate_balances(changelog_df))
    assert collect_sorted_rows(findings_df, "seq", "finding", "previous_seq") == [
        (2, "time_fell", 0),
        (3, "count_repeated", 2),
        (4, "count_gap", 3),
        (5, "count_fell", 4),
        (8, "count_repeated", 7),
    ]


def test_only_unambiguous_formatting_errors_are_repaired(spark, tmp_path):
    # Synthetic payloads; all but the last are intentionally invalid.
    values = [
        """{'name':'A "B"','amount':1.25,'time':'t'}""",
        '{name:"Ann", amount:"-3", time:"t"}',
        '{"name":["Ann"],"amount":[2.5],"time":["t"]}',
        '{"name":["Ann","Bo"],"amount":1,"time":"t"}',
        '{"name":{"full":"Ann"},"amount":1,"time":"t"}',
        """{'name':'Ann','amount':'1,"name":"Bo"','time':'t'}""",
        "{'name':'Ann','amount':1}",
        "{'name':'Ann','amount':1,'time':'t'",
        "{'name':'Ann','amount':1,'time':'t'} {'name':'Bo','amount':2,'time':'t'}",
        '[{"name":"Ann","amount":1,"time":"t"}]',
        None,
        transaction("Ann", 1),
    ]
    deliver(log_path(str(tmp_path), "bank_transactions"), numbered(values) * 2)
    assert collect_sorted_rows(
        repair_transactions(spark, str(tmp_path)), "seq", "reason", "repaired"
    ) == [
        (0, "malformed_json", r'{"name":"A \"B\"","amount":1.25,"time":"t"}'),
        (1, "malformed_json", '{"name":"Ann","amount":-3,"time":"t"}'),
        (2, "bad_name", '{"name":"Ann","amount":2.5,"time":"t"}'),
    ]


@pytest.mark.parametrize(
    "members, name, amount",
    [
        # Synthetic JSON members that intentionally use non-strict syntax.
        ("'name':'Ann','amount':123456789012.123456", "Ann", "123456789012.123456"),
        ("name:1.50,amount:[123456789012.123456]", "1.50", "123456789012.123456"),
        ("'name':'[7]','amount':1", "[7]", "1"),
        ("'name':'Ann','fee':{'a':1},'amount':1e2", "Ann", "1e2"),
        ("'name':'A}n','amount':-0.10", "A}n", "-0.10"),
        ("'name':'[x] Ltd','amount':1", "[x] Ltd", "1"),
        (r"""'name':'O\'B \\"x\"',amount:1""", 'O\'B \\"x"', "1"),
        ("""'name':'"amount":[2], a:',amount:1""", '"amount":[2], a:', "1"),
    ],
)
def test_repair_preserves_name_and_amount_exactly(spark, members, name, amount):
    malformed_df = create_dataframe(spark, numbered([f"{{{members},'time':'t'}}"]))
    repaired = collect_sorted_rows(
        transactions.repair_transactions(malformed_df), "record_key", "record_value"
    )
    assert repaired == [
        (name, f'{{"name":{json.dumps(name)},"amount":{amount},"time":"t"}}')
    ]
