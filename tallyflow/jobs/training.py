"""Train models on full stored logs.

Each job saves its model to `model_dir`, which must be a new path, and returns its predictions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import preferences
from tallyflow.domain.transactions import accepted_transactions
from tallyflow.models import next_color, segments, subjects, volume
from tallyflow.sources.outputs import write_table
from tallyflow.sources.records import empty_df, read_log, ensure_min_partitions
from tallyflow.sources.scratch import materialize


def account_segments(spark: SparkSession, source: str, model_dir: str) -> DataFrame:
    """Cluster accounts and return their features and `segment`. Saves no model without accounts."""
    amounts = accepted_transactions(
        ensure_min_partitions(read_log(spark, source)), "name", "amount"
    )
    features = materialize(segments.account_features(amounts))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    model = segments.fit_segments(features)
    model.save(model_dir)
    return segments.assign_segments(model, features)


def text_subjects(spark: SparkSession, source: str, model_dir: str) -> DataFrame:
    """Fit a topic model; return the `share` per `feed` and `subject`. Saves no model without terms."""
    terms = materialize(
        subjects.tokenize_lines(ensure_min_partitions(read_log(spark, source)))
    )
    passages = materialize(subjects.pool_passages(terms))
    model = subjects.fit_topic_model(passages)
    if model is None:
        return empty_df(
            spark, "feed STRING, subject INT, share DOUBLE, leading_words STRING"
        )
    model.save(model_dir)
    feed_topics = model.feed_mixes(passages).join(
        model.leading_words(passages), "subject"
    )
    return feed_topics.select("feed", "subject", "share", "leading_words")


def next_colors(
    spark: SparkSession, source: str, model_dir: str, until: datetime
) -> DataFrame:
    """Train on the choices sent before `until` and predict probabilities for the rest."""
    lines = preferences.screen_lines(read_log(spark, source))
    examples = materialize(
        next_color.build_examples(preferences.extract_choices(lines, "record_ts"))
    )
    is_training = F.col("record_ts") < until
    model = next_color.fit_next_color(examples.filter(is_training))
    model.save(model_dir)
    return next_color.predict_next_color(model, examples.filter(~is_training))


def hourly_load(
    spark: SparkSession, source: str, model_dir: str, until: datetime
) -> DataFrame:
    """Train on the transactions sent before `until` and forecast the next week's hourly volume."""
    transactions = accepted_transactions(
        ensure_min_partitions(read_log(spark, source)), "record_ts"
    )
    volumes = materialize(volume.hourly_volumes(transactions))
    seasonality = write_table(volume.fit_weekly_seasonality(volumes, until), model_dir)
    return volume.forecast_week(seasonality, volumes, until)
