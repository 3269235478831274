"""Plans that read `text_lines` and the legacy system's counts in `prior_counts`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import counts, words
from tallyflow.functions.wire import encode_long, encode_text
from tallyflow.jobs import backfills, merges, training
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.operators.screening import upsert_outcome
from tallyflow.plans.common import (
    in_any_order,
    load,
    load_to_parse,
    log_path,
    build_and_run,
)
from tallyflow.sources.files import VERSION_COLUMN
from tallyflow.sources.outputs import write_table
from tallyflow.sources.replay import Replay
from tallyflow.sources.scratch import create_scratch_folder
from tallyflow.streaming import words as live


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the word count table."""
    output = create_scratch_folder(spark, "word-counts")
    return backfills.word_counts(spark, log_path(data_dir, "text_lines"), output)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per lowercased word, with its position and its line's key."""
    tokens = words.tokenize(load(spark, data_dir, "text_lines"))
    return tokens.select("seq", "pos", "record_key", "word")


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams for phrase detection."""
    return words.count_bigrams(load_to_parse(spark, data_dir, "text_lines"))


def word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by their centrality in the word co-occurrence graph."""
    return words.rank_words(load_to_parse(spark, data_dir, "text_lines"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 words by day-over-day growth."""
    return words.trending(load_to_parse(spark, data_dir, "text_lines"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per day and overall from persisted daily sketches."""
    daily_sketches = words.daily_vocabularies(
        load_to_parse(spark, data_dir, "text_lines")
    )
    return words.vocabulary_by_span(
        write_table(daily_sketches, create_scratch_folder(spark, "vocabularies"))
    )


def line_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a topic model; return topic shares per feed with each topic's top words."""
    model_dir = create_scratch_folder(spark, "subject-model")
    return training.text_subjects(spark, log_path(data_dir, "text_lines"), model_dir)


def wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate and re-encode the binary count records."""
    records = counts.validate_counts(
        deduplicate_records(load(spark, data_dir, "prior_counts"))
    )
    has_valid_count = F.col("reason").isNull() & F.col("n").isNotNull()
    return records.select(
        "seq",
        "topic",
        upsert_outcome(),
        "key_text",
        F.when(has_valid_count, F.col("n")).alias("n"),
        F.when(has_valid_count, F.hex(encode_text(F.col("key_text")))).alias("key_hex"),
        F.when(has_valid_count, F.hex(encode_long(F.col("n")))).alias("value_hex"),
    )


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy word counts and merge in the counts from the new text."""
    output = create_scratch_folder(spark, "merged-words")
    merges.take_over_word_counts(spark, log_path(data_dir, "prior_counts"), output)
    merges.merge_lines(spark, log_path(data_dir, "text_lines"), output)
    return merges.word_table(spark, output).read()


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count application and return its latest published counts."""
    locations = build_and_run(
        spark, live.word_counter, in_any_order(spark, data_dir, "text_lines")
    )
    return live.published_word_counts(spark, locations)


def update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one week of text per micro-batch and return the word count changelog."""
    locations = build_and_run(
        spark, live.weekly_updates, Replay.by_week(load(spark, data_dir, "text_lines"))
    )
    return live.weekly_update_log(spark, locations).read().drop(VERSION_COLUMN)


def top_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final streaming leaderboard of the 100 most frequent words."""
    locations = build_and_run(
        spark, live.leaderboard, in_any_order(spark, data_dir, "text_lines")
    )
    return live.leaderboard_table(spark, locations).read()


def approx_frequent_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words that make up at least 0.1% of the stream) with bounded state."""
    locations = build_and_run(
        spark, live.frequent_word_tracker, in_any_order(spark, data_dir, "text_lines")
    )
    return live.frequent_words(spark, locations)
