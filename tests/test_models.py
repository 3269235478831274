"""Tests for models on small synthetic logs with known structure and on nearly empty logs."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyflow.domain import preferences
from tallyflow.functions.instants import HOUR_MS, WEEK_MS
from tallyflow.models import next_color, segments, subjects, volume
from tallyflow.sources.scratch import materialize
from tests.support import (
    create_dataframe,
    ms_to_datetime,
    numbered,
    record,
    collect_sorted_rows,
)


def test_topic_model_identifies_known_topics_in_unseen_feeds(spark, tmp_path):
    rng = random.Random(8)
    themes = ("sea", "sky", "land")

    def generate_tokenized_lines(label, count):
        def generate_line(theme):
            return "The " + " ".join(f"{theme}{rng.randrange(50)}," for _ in range(4))

        sampled_themes = [rng.choice(themes) for _ in range(count)]
        rows = [
            record(seq, generate_line(theme), f"{label} {theme}")
            for seq, theme in enumerate(sampled_themes)
        ]
        rows += [record(-1, None), record(-2, "?!", "mute")]
        return subjects.tokenize_lines(create_dataframe(spark, rows))

    training_df = subjects.pool_passages(generate_tokenized_lines("old", 900))
    subjects.fit_topic_model(training_df, 6).save(str(tmp_path / "m"))
    model = subjects.SubjectModel.load(str(tmp_path / "m"))
    top_words = dict(collect_sorted_rows(model.leading_words(training_df)))
    topic_shares = collect_sorted_rows(
        model.feed_mixes(subjects.pool_passages(generate_tokenized_lines("new", 60)))
    )
    assert {feed for feed, *_ in topic_shares} == {f"new {theme}" for theme in themes}
    for theme in themes:
        pure_topics = [
            topic for topic, words in top_words.items() if words.count(theme) == 10
        ]
        assert (
            sum(
                share
                for feed, topic, share in topic_shares
                if theme in feed and topic in pure_topics
            )
            > 0.9
        )


def test_topic_model_finds_rare_term_topic_in_large_vocabulary(spark):
    rng = random.Random(3)
    texts = []
    for feed, n_terms, occurrences in (("common", 6_000, 10), ("rare", 9_000, 6)):
        words = [f"{feed}{number}" for number in range(n_terms)] * occurrences
        rng.shuffle(words)
        texts += [
            (" ".join(words[start : start + 100]), feed)
            for start in range(0, len(words), 100)
        ]
    lines_df = create_dataframe(
        spark, [record(seq, *text) for seq, text in enumerate(texts)]
    )
    passages_df = materialize(subjects.pool_passages(subjects.tokenize_lines(lines_df)))
    model = subjects.fit_topic_model(passages_df, 4)
    top_words = dict(collect_sorted_rows(model.leading_words(passages_df)))
    topic_shares = collect_sorted_rows(
        model.feed_mixes(passages_df).filter("feed = 'rare'"), "subject", "share"
    )
    assert (
        sum(
            share
            for topic, share in topic_shares
            if top_words[topic].count("rare") == 10
        )
        > 0.5
    )


def test_fit_topic_model_returns_none_for_insufficient_data(spark):
    terms_df = subjects.tokenize_lines(
        create_dataframe(spark, numbered(["only once", None, ""]))
    )
    assert subjects.fit_topic_model(subjects.pool_passages(terms_df)) is None


def test_saved_segment_model_assigns_segments_to_new_accounts(spark, tmp_path):
    def build_features(rows):
        return segments.account_features(
            create_dataframe(spark, rows, "name STRING, amount DOUBLE")
        )

    training_df = build_features([("small", 1.0), ("large", 9000.0)])
    segments.fit_segments(training_df).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    all_accounts_df = training_df.union(build_features([("new", 7000.0)]))
    labels = dict(
        collect_sorted_rows(
            segments.assign_segments(model, all_accounts_df), "name", "segment"
        )
    )
    assert labels["new"] == labels["large"] != labels["small"]


def test_features_do_not_leak_current_or_future_choices(spark, either_slicing):
    def build_features(colors):
        log_df = create_dataframe(
            spark, [record(seq, color, "ann") for seq, color in enumerate(colors)]
        )
        return collect_sorted_rows(
            next_color.build_examples(log_df), "seq", "previous_color", "habits"
        )

    prefix = ["red"] * 6 + ["blue"]
    assert (
        build_features([*prefix, "red"])
        == build_features([*prefix, "green", "green"])[:7]
    )
    assert build_features([*prefix, "red"])[-1] == (7, "blue", [0.7, 0.1, 0.2])


def test_color_probabilities_are_uniform_without_training_data(spark):
    examples_df = next_color.build_examples(
        create_dataframe(spark, [record(1, "red", "ann"), record(2, "red", "ann")])
    )
    model = next_color.fit_next_color(examples_df.filter("seq < 0"))
    (row,) = collect_sorted_rows(next_color.predict_next_color(model, examples_df))
    assert row[3:] == pytest.approx([1 / 3] * 3)


def test_color_without_outgoing_transitions_retains_users(spark):
    log = [record(1, "red", "ann"), record(2, "blue", "ann"), record(3, "red", "bo")]
    shares = collect_sorted_rows(
        preferences.forecast_shares(create_dataframe(spark, log), steps=1)
    )
    assert [share for *_, share in shares] == [0.5, 0, 0.5, 1, 0, 0]
    assert preferences.forecast_shares(create_dataframe(spark, [])).isEmpty()


def test_seasonality_ignores_outliers_and_forecast_week_data(spark):
    def compute_forecast(overrides):
        base_volumes = {
            hour * HOUR_MS: 100 * (hour % 24 > 7) for hour in range(3 * 168)
        }
        volumes_df = create_dataframe(
            spark, (base_volumes | overrides).items(), "hour_ms BIGINT, volume BIGINT"
        )
        return [
            value
            for _, value in collect_sorted_rows(
                volume.fit_weekly_seasonality(volumes_df, ms_to_datetime(3 * WEEK_MS))
            )
        ]

    baseline = compute_forecast({})
    assert baseline == pytest.approx([100 * (hour % 24 > 7) for hour in range(168)])
    assert compute_forecast({3 * WEEK_MS: 10**6}) == baseline
    assert compute_forecast({9 * HOUR_MS: 10**6}) == pytest.approx(baseline, abs=10)


def test_seasonality_preserves_day_specific_hourly_patterns(spark):
    def get_base_volume(hour):
        is_night_shift = hour % 168 < 48
        return 5000 if (hour % 24 < 8) == is_night_shift else 100

    history = [
        (hour * HOUR_MS, get_base_volume(hour) + hour // 168 - 1)
        for hour in range(3 * 168)
    ]
    volumes_df = create_dataframe(spark, history, "hour_ms BIGINT, volume BIGINT")
    seasonality = collect_sorted_rows(
        volume.fit_weekly_seasonality(volumes_df, ms_to_datetime(3 * WEEK_MS))
    )
    assert seasonality == [
        (hour, pytest.approx(get_base_volume(hour), abs=0.1)) for hour in range(168)
    ]


def forecast_next_week(spark, history):
    """Return next week's hourly forecast, given whole weeks of hourly volumes."""
    rows = [(hour * HOUR_MS, value) for hour, value in enumerate(history) if value]
    volumes_df = create_dataframe(spark, rows, "hour_ms BIGINT, volume BIGINT")
    seasonality_df = volume.fit_weekly_seasonality(
        volumes_df, ms_to_datetime(len(history) * HOUR_MS)
    )
    return [value for _, value in collect_sorted_rows(seasonality_df)]


@pytest.mark.parametrize(
    "levels, expected",
    [
        ([1000, 1000, 3000], 5000 / 3),
        ([0, 0, 100], 100),
        ([300, 0, 300], 200),
        ([0], 0),
    ],
)
def test_level_is_mean_of_recent_weeks_since_log_start(spark, levels, expected):
    history = [level for level in levels for _ in range(168)]
    assert forecast_next_week(spark, history) == pytest.approx([expected] * 168)


def test_single_day_of_history_sets_seasonality_for_all_days(spark):
    hourly_volumes = [10] * 8 + [100] * 16
    assert forecast_next_week(spark, [0] * 144 + hourly_volumes) == pytest.approx(
        hourly_volumes * 7
    )


def test_older_weeks_improve_seasonality_without_biasing_level(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.uniform(10, 30, 168)
    older = rng.poisson(np.tile(true_rates * 400, 5))
    recent = rng.poisson(np.tile(true_rates, 3))

    def compute_mae(*periods):
        return np.abs(
            forecast_next_week(spark, np.concatenate(periods).tolist()) - true_rates
        ).mean()

    assert compute_mae(older, recent) < 0.6 * compute_mae(recent)
    assert compute_mae(np.full(5 * 168, 9000), recent) < 1.1 * compute_mae(recent)
