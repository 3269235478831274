"""Plans that read `color_lines`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import preferences
from tallyflow.jobs import backfills, training
from tallyflow.plans.common import (
    EARLIER_STATE,
    HOLDOUT_START,
    in_any_order,
    in_log_order,
    load,
    load_choices,
    log_path,
    create_locations,
    build_and_run,
    run_replays,
)
from tallyflow.sources.files import VERSION_COLUMN
from tallyflow.sources.replay import Replay
from tallyflow.sources.scratch import materialize, create_scratch_folder
from tallyflow.streaming import archive, folds
from tallyflow.streaming import preferences as live


def parse_pairs(spark: SparkSession, data_dir: str, delimiter: str = ",") -> DataFrame:
    """Parse delimited lines into lowercase user and color, without applying the allowlist."""
    return preferences.parse_pairs(load(spark, data_dir, "color_lines"), delimiter)


def preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table of current user counts per color."""
    output = create_scratch_folder(spark, "preference-counts")
    return backfills.preference_counts(spark, log_path(data_dir, "color_lines"), output)


def current_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table of each user's current color."""
    output = create_scratch_folder(spark, "preferences")
    return backfills.current_preferences(
        spark, log_path(data_dir, "color_lines"), output
    )


def retraction_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full changelog of color counts, including retractions."""
    output = create_scratch_folder(spark, "preference-changelog")
    return backfills.preference_changelog(
        spark, log_path(data_dir, "color_lines"), output
    )


def daily_preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per color as of the end of each day."""
    return preferences.daily_counts(load_choices(spark, data_dir, "record_ts"))


def preference_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count color transitions between users' consecutive choices."""
    return preferences.transition_counts(materialize(load_choices(spark, data_dir)))


def preference_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each color's share over 20 steps using the observed transition rates."""
    return preferences.forecast_shares(materialize(load_choices(spark, data_dir)))


def next_color_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and save a model that predicts a user's next color, and score the holdout set."""
    model_dir = create_scratch_folder(spark, "next-color-model")
    return training.next_colors(
        spark, log_path(data_dir, "color_lines"), model_dir, holdout_start
    )


def preference_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming preference application and return its latest published counts."""
    locations = build_and_run(
        spark, live.preference_counter, in_any_order(spark, data_dir, "color_lines")
    )
    return live.published_preference_counts(spark, locations)


def staged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all choices read from the intermediate log by a downstream streaming query."""
    locations = build_and_run(
        spark, live.choice_feed, in_any_order(spark, data_dir, "color_lines")
    )
    choices = live.choice_feed_log(spark, locations).read()
    return choices.select("seq", "record_key", "record_value").toDF(
        "seq", "user_name", "color"
    )


def retraction_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full changelog of color counts, including retractions, and read it back."""
    locations = build_and_run(
        spark, live.retraction_publisher, in_log_order(spark, data_dir, "color_lines")
    )
    return live.retraction_log(spark, locations).read().drop(VERSION_COLUMN)


def choice_streaks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's streaks of same-color choices with a stateful streaming fold."""
    fold = preferences.streak_fold()
    replay = in_log_order(spark, data_dir, "color_lines")
    locations = create_locations(spark, replay.inbox)
    choices = preferences.extract_choices(
        preferences.screen_lines(locations.stream(spark))
    )
    user_choices = choices.withColumnRenamed("record_key", "user_name")
    run_replays(
        folds.build_keyed_fold_app(spark, locations, user_choices, "user_name", fold),
        replay,
    )
    return folds.fold_log(
        spark, locations, user_choices, "user_name", fold
    ).read_latest("user_name")


def compacted_choices_stream(
    spark: SparkSession, data_dir: str, cut: datetime = EARLIER_STATE
) -> DataFrame:
    """Compact the choice log at `cut`, append the later choices, and read it as a new consumer.

    Each row flags whether it is the user's latest choice and has its color's last published count.
    """
    replay = Replay(load(spark, data_dir, "color_lines"), F.col("record_ts") >= cut)
    locations = create_locations(spark, replay.inbox)
    counter = live.preference_counter(spark, locations)
    replay.deliver(0)
    counter.catch_up()
    live.compact_choices(spark, locations)
    run_replays(counter, replay)

    consumer_locations = create_locations(
        spark, live.choice_log(spark, locations).folder.path
    )
    archive.archiver(
        spark,
        {"choices": consumer_locations.input},
        consumer_locations.output,
        consumer_locations.checkpoint,
    ).catch_up()
    consumed_df = archive.read_archive(spark, consumer_locations.output).selectExpr(
        "seq", "record_key AS user_name", "record_value AS color"
    )
    latest_seqs = materialize(
        consumed_df.groupBy("user_name").agg(F.max("seq").alias("seq"))
    )
    counts = materialize(
        live.published_preference_counts(spark, locations).selectExpr("color", "n")
    )
    return (
        consumed_df.join(
            latest_seqs.select("seq", F.lit(True).alias("is_current")), "seq", "left"
        )
        .join(counts, "color")
        .selectExpr("seq", "user_name", "color", "is_current IS NOT NULL", "n")
        .toDF("seq", "user_name", "color", "is_current", "color_n")
    )
