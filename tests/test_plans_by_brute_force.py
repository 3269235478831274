"""Check plans with no SQL equivalent against plain Python, error bounds or holdout data."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pytest

from tallyflow.domain.payments import DEMO_CUSTOMERS
from tallyflow.domain.preferences import COLORS
from tallyflow.functions.instants import HOUR_MS, WEEK_MS, epoch_ms
from tallyflow.plans import accounts, balances, preferences, transactions, words
from tallyflow.plans.common import HOLDOUT_START
from tallyflow.plans.common_sql import CHOICES, LOG_DAY, TOKENS, TRANSACTIONS, millis
from tests import model
from tests.made_up_logs import write_logs
from tests.support import collect_sorted_rows, fetch_sql_rows

HOLDOUT_MS = epoch_ms(HOLDOUT_START)
RECORD_MS = millis("record_ts")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_logs(str(tmp_path_factory.mktemp("logs")))


def read_valid_transactions(data_dir, columns):
    sql = f"WITH {TRANSACTIONS} SELECT {columns} FROM transactions ORDER BY seq"
    return fetch_sql_rows(sql, data_dir)


def choices(data_dir, columns):
    return fetch_sql_rows(
        f"WITH {CHOICES} SELECT {columns} FROM choices ORDER BY seq", data_dir
    )


def lines(data_dir):
    return [
        line
        for (line,) in fetch_sql_rows("SELECT record_value FROM text_lines", data_dir)
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_word_rank(spark, data_dir):
    edges = [
        pair for line in lines(data_dir) for pair in pairwise(model.tokenize(line))
    ]
    weights, scores = model.page_rank(edges, iterations=10)
    result = collect_sorted_rows(words.word_rank(spark, data_dir))
    assert {word: weight for word, weight, _ in result} == weights
    assert {word: score for word, _, score in result} == pytest.approx(scores, rel=1e-9)


def test_distinct_words(spark, data_dir):
    tokens = fetch_sql_rows(
        f"WITH {TOKENS} SELECT {LOG_DAY}, word FROM tokens", data_dir
    )
    words_by_span = group_by_key(
        (span, word) for day, word in tokens for span in (str(day), "all")
    )
    assert collect_sorted_rows(words.approx_distinct_words(spark, data_dir)) == [
        (span, len(span_words), approx_count(len(set(span_words))))
        for span, span_words in sorted(words_by_span.items())
    ]


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(
        word for line in lines(data_dir) for word in model.tokenize(line)
    )
    total = exact_counts.total()
    result = collect_sorted_rows(words.approx_frequent_words_stream(spark, data_dir))
    assert {word for word, *_ in result} >= {
        w for w, n in exact_counts.items() if n * 1000 >= total
    }
    for word, estimate, reported_total in result:
        assert reported_total == total
        assert abs(estimate - exact_counts[word]) <= total / 2000 <= exact_counts[word]


def test_each_feed_has_complete_topic_distribution(spark, data_dir):
    result = collect_sorted_rows(words.line_topics(spark, data_dir))
    shares_by_feed = group_by_key((feed, share) for feed, _, share, _ in result)
    assert None in shares_by_feed and len(shares_by_feed) > 1
    assert all(
        len(shares) == 12 and sum(shares) == pytest.approx(1)
        for shares in shares_by_feed.values()
    )
    assert len({top_words for *_, top_words in result}) == 12


def test_preference_forecast(spark, data_dir):
    choice_rows = choices(data_dir, "user_name, previous_color, color")
    transitions = Counter((before, after) for _, before, after in choice_rows)
    transition_matrix = np.array(
        [[transitions[before, after] for after in COLORS] for before in COLORS], float
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    user_counts = Counter({user: color for user, _, color in choice_rows}.values())
    shares = np.array([user_counts[color] / user_counts.total() for color in COLORS])
    expected = {
        (step, color): share
        for step in range(21)
        for color, share in zip(
            COLORS, shares @ np.linalg.matrix_power(transition_matrix, step)
        )
    }
    result = collect_sorted_rows(preferences.preference_forecast(spark, data_dir))
    assert {(step, color): share for step, color, share in result} == pytest.approx(
        expected
    )


def test_next_color_model_is_no_worse_than_transition_frequency_baseline(
    spark, data_dir
):
    choice_rows = choices(
        data_dir, f"seq, previous_color, color, {RECORD_MS} < {HOLDOUT_MS}"
    )
    transitions = Counter(
        (before, after) for _, before, after, is_training in choice_rows if is_training
    )
    holdout = [
        (seq, before, after)
        for seq, before, after, is_training in choice_rows
        if before and not is_training
    ]
    result = collect_sorted_rows(preferences.next_color_model(spark, data_dir))
    assert [row[:3] for row in result] == holdout
    log_loss = baseline_loss = 0
    for _, before, after, *probabilities in result:
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        log_loss -= math.log(probabilities[COLORS.index(after)])
        baseline_loss -= math.log(
            (transitions[before, after] + 1)
            / sum(transitions[before, c] + 1 for c in COLORS)
        )
    assert log_loss <= baseline_loss


def test_synthetic_transactions(spark, data_dir):
    ticks = fetch_sql_rows(
        f"SELECT DISTINCT seq, {RECORD_MS} FROM bank_transactions", data_dir
    )
    result = collect_sorted_rows(transactions.generate_transactions(spark, data_dir))
    assert [
        (seq, model.parse_timestamp_ms(time)) for seq, _, _, time, _ in result
    ] == sorted(ticks)
    for _, key, amount, time, value in result:
        assert json.loads(value) == {"name": key, "amount": amount, "time": time}
        assert 0 <= amount <= 10 and model.round_to_cents(amount) == amount
    expected_count = pytest.approx(len(ticks) / len(DEMO_CUSTOMERS), rel=0.1)
    assert dict(Counter(row[1] for row in result)) == dict.fromkeys(
        DEMO_CUSTOMERS, expected_count
    )
    assert np.mean([row[2] for row in result]) == pytest.approx(5, abs=0.15)


def test_balance_records_round_trip(spark, data_dir):
    def parse_balance(value):
        fields = model.parse_strict_json_object(value) or {}
        count, balance, time = (
            model.scalar(fields.get(field)) for field in ("count", "balance", "time")
        )
        if None in (count, model.parse_amount(balance), model.parse_timestamp_ms(time)):
            return None
        return int(count), float(balance), model.parse_timestamp_ms(time)

    raw_rows = fetch_sql_rows(
        "SELECT DISTINCT seq, record_key, record_value FROM prior_balances", data_dir
    )
    result = collect_sorted_rows(balances.balance_records(spark, data_dir))
    for (seq, key, value), row in zip(sorted(raw_rows), result, strict=True):
        if key is not None and parse_balance(value):
            assert row[:6] == (seq, key, "ok", *parse_balance(value))
            assert list(json.loads(row[6])) == ["count", "balance", "time"]
            assert parse_balance(row[6]) == parse_balance(value)
        else:
            outcome = (
                "null_key" if key is None else "deleted" if value is None else "invalid"
            )
            assert row == (seq, key, outcome, None, None, None, None)


def test_overdrafts_are_declined(spark, data_dir):
    expected = []
    for name, amounts in sorted(
        group_by_key(read_valid_transactions(data_dir, "name, amount")).items()
    ):
        balance = n_applied = 0
        for amount in amounts:
            if balance + amount >= 0:
                balance = balance + amount
                n_applied = n_applied + 1
        expected.append((name, n_applied, len(amounts) - n_applied, float(balance)))
    assert collect_sorted_rows(accounts.fold_by_key_stream(spark, data_dir)) == expected


def test_replayed_balances_include_valid_and_repaired_transactions(spark, data_dir):
    amounts_by_account = group_by_key(read_valid_transactions(data_dir, "name, amount"))
    recovered_counts = Counter()
    for (value,) in collect_sorted_rows(
        transactions.repair_transactions(spark, data_dir), "repaired"
    ):
        fields = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        amounts_by_account[fields["name"]].append(
            fields["amount"].quantize(Decimal("1e-6"), ROUND_HALF_UP)
        )
        recovered_counts[fields["name"]] += 1
    expected = [
        (name, len(amounts), float(sum(amounts)), recovered_counts[name])
        for name, amounts in amounts_by_account.items()
    ]
    result_df = balances.replay_quarantine_stream(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "name", "n", "balance", "recovered"
    ) == sorted(expected)


def test_amount_quantiles(spark, data_dir):
    amounts_by_account = group_by_key(read_valid_transactions(data_dir, "name, amount"))
    result = collect_sorted_rows(accounts.approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (name, len(amounts)) for name, amounts in amounts_by_account.items()
    )
    for name, n, *estimates in result:
        sorted_amounts = sorted(map(float, amounts_by_account[name]))
        tolerance = 0.01 * n + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_active_accounts(spark, data_dir):
    names_by_day = group_by_key(read_valid_transactions(data_dir, f"{LOG_DAY}, name"))

    def count_active(day, window_days):
        return len(
            {
                name
                for lag in range(window_days)
                for name in names_by_day.get(day - timedelta(lag), ())
            }
        )

    assert collect_sorted_rows(
        accounts.approx_active_accounts_stream(spark, data_dir)
    ) == [
        (day, approx_count(count_active(day, 1)), approx_count(count_active(day, 7)))
        for day in sorted(names_by_day)
    ]


def test_linked_accounts(spark, data_dir):
    edges = [
        (name, key or name)
        for name, key in read_valid_transactions(data_dir, "name, record_key")
    ]
    names = {name for name, _ in edges}
    components = model.connected_components(edges)
    names_by_component = {
        component: component & names for component in set(components.values())
    }
    summaries = {
        component: (min(members), len(members))
        for component, members in names_by_component.items()
    }
    expected = [(name, *summaries[components[name]]) for name in sorted(names)]
    assert collect_sorted_rows(accounts.linked_accounts(spark, data_dir)) == expected


def test_segment_inertia_is_no_worse_than_single_feature_quintiles(spark, data_dir):
    amounts_by_account = group_by_key(
        read_valid_transactions(data_dir, "name, CAST(amount AS DOUBLE)")
    )
    result = collect_sorted_rows(accounts.account_segments(spark, data_dir))
    assert [row[0] for row in result] == sorted(amounts_by_account)
    for name, *features, _ in result:
        amounts = np.array(amounts_by_account[name])
        expected = [
            math.log1p(len(amounts)),
            math.log1p(np.abs(amounts).mean()),
            (amounts < 0).mean(),
        ]
        assert features == pytest.approx(expected)

    points, labels = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    points /= points.std(axis=0)

    def compute_squared_distances(assignments):
        centroids = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(assignments):
        return compute_squared_distances(assignments)[
            np.arange(len(points)), assignments
        ].sum()

    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    for feature in points.T:
        quintiles = feature.argsort(kind="stable").argsort() * 5 // len(points)
        assert compute_inertia(labels) <= compute_inertia(quintiles)


def test_volume_forecast_is_no_worse_than_mean_of_previous_weeks(spark, data_dir):
    volumes = Counter(
        ms - ms % HOUR_MS for (ms,) in read_valid_transactions(data_dir, RECORD_MS)
    )
    hours = range(HOLDOUT_MS, HOLDOUT_MS + WEEK_MS, HOUR_MS)
    result = collect_sorted_rows(accounts.forecast_hourly_volume(spark, data_dir))
    assert [row[:2] for row in result] == [(hour, volumes[hour]) for hour in hours]
    assert min(forecast for *_, forecast in result) >= 0
    means = (
        np.mean([volumes[hour - lag * WEEK_MS] for lag in (1, 2, 3)]) for hour in hours
    )
    baseline_error = sum(abs(mean - volumes[hour]) for hour, mean in zip(hours, means))
    assert (
        sum(abs(forecast - actual) for _, actual, forecast in result) <= baseline_error
    )
