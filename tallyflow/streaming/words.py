"""Streaming word count applications over text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import counts, words
from tallyflow.functions.instants import utc_monday
from tallyflow.operators.ranking import top_rows
from tallyflow.operators.screening import fail_on, prune_raw_columns
from tallyflow.operators.sketches import FREQUENT_ITEMS_SCHEMA, merge_frequent_items
from tallyflow.sources.files import VERSION_COLUMN
from tallyflow.sources.outputs import Log, Table
from tallyflow.sources.scratch import materialize
from tallyflow.streaming.application import (
    Application,
    Batch,
    Locations,
    foreach_batch,
    run_concurrently,
    write_batches,
)
from tallyflow.streaming.intake import Intake

# Sketch capacity as a multiple of the maximum number of frequent words. This bounds the estimation
# error at a quarter of the threshold.
_SUMMARY_HEADROOM = 4


def word_counter(
    spark: SparkSession, at: Locations, strict: bool = False
) -> Application:
    """Maintain running word counts and append each batch's updates as wire-format records."""
    intake = Intake(spark, at)
    log = at.log(spark, counts.COUNT_RECORD_SCHEMA)
    lines = words.screen_lines(at.stream(spark))
    word_counts = words.count_words(words.tokenize(lines))

    def process_batch(batch: Batch) -> None:
        validation_rows = batch.rows.filter(F.col("word").isNull())
        updated_counts = counts.encode_counts(
            batch.rows.filter(F.col("word").isNotNull()), "word"
        )
        fail_on(validation_rows, words.FATAL if strict else ())
        run_concurrently(
            spark,
            lambda: intake.record(validation_rows, batch.number),
            lambda: at.publish(log, updated_counts, batch.number),
        )

    # Union the per-line validation results and the counts into one query so they advance together.
    # Valid lines only need to be counted, so their rows are all nulls, which take no storage space.
    validation_results = prune_raw_columns(lines).withColumn(
        "seq", F.when(F.col("reason").isNotNull(), F.col("seq"))
    )
    combined = validation_results.unionByName(word_counts, allowMissingColumns=True)
    return Application(
        spark, "words", at, {"counts": foreach_batch(combined, process_batch)}
    )


def published_word_counts(spark: SparkSession, at: Locations) -> DataFrame:
    """Return the latest `n` and `value_hex` published by `word_counter` for each `word`."""
    return counts.current_counts(
        at.log(spark, counts.COUNT_RECORD_SCHEMA).read(), "word", VERSION_COLUMN
    )


def weekly_update_log(spark: SparkSession, at: Locations) -> Log:
    """Return the output log of `weekly_updates`."""
    return at.log(spark, "week_start DATE, word STRING, n BIGINT")


def weekly_updates(spark: SparkSession, at: Locations) -> Application:
    """For each word in a batch, append its running count and the latest week it appeared in."""
    log = weekly_update_log(spark, at)
    lines = at.stream(spark).withColumn(
        "week_start", utc_monday(F.unix_millis("record_ts"))
    )
    word_counts = (
        words.tokenize(lines)
        .groupBy("word")
        .agg(F.max("week_start").alias("week_start"), F.count("*").alias("n"))
    )
    return Application(
        spark, "weekly-updates", at, {"counts": write_batches(word_counts, log.append)}
    )


def leaderboard_table(spark: SparkSession, at: Locations) -> Table:
    """Return the output table of `leaderboard`."""
    return Table(spark, f"{at.output}/table", "place INT, word STRING, n BIGINT")


def leaderboard(spark: SparkSession, at: Locations, k: int = 100) -> Application:
    """Replace the table of the `k` most frequent words after each batch.

    Counts only increase, so the only candidates are the previous top `k` and the updated words.
    """
    table = leaderboard_table(spark, at)

    def write_batch(updated_counts: DataFrame, version: int) -> bool:
        sort_order = [F.desc("n"), "word"]
        previous_top_k = table.read(before=version).drop("place")
        candidates = (
            updated_counts.orderBy(*sort_order).limit(k).unionByName(previous_top_k)
        )
        latest_counts = candidates.groupBy("word").agg(F.max("n").alias("n"))
        return table.replace(top_rows(latest_counts, sort_order, k), version)

    word_counts = words.count_words(words.tokenize_nonempty(at.stream(spark)))
    return Application(
        spark, "leaderboard", at, {"counts": write_batches(word_counts, write_batch)}
    )


def frequent_word_summary(spark: SparkSession, at: Locations) -> Table:
    """Return the table that holds the complete state of `frequent_word_tracker`."""
    return Table(spark, f"{at.output}/table", FREQUENT_ITEMS_SCHEMA)


def frequent_word_tracker(
    spark: SparkSession, at: Locations, one_in: int = 1000
) -> Application:
    """Track words with a relative frequency of at least 1 / `one_in` in a fixed-size sketch."""
    table = frequent_word_summary(spark, at)

    def write_batch(tokens: DataFrame, version: int) -> bool:
        previous_summary = table.read(before=version)
        capacity = _SUMMARY_HEADROOM * one_in
        batch_counts = materialize(words.count_words(tokens).toDF("item", "n"))
        return table.replace(
            merge_frequent_items(previous_summary, batch_counts, capacity), version
        )

    stage = write_batches(
        words.tokenize_nonempty(at.stream(spark)).select("word"), write_batch
    )
    return Application(spark, "frequent-words", at, {"summary": stage})


def frequent_words(spark: SparkSession, at: Locations, one_in: int = 1000) -> DataFrame:
    """Return every word at or above the tracker's threshold, and none below 75% of it."""
    summary = frequent_word_summary(spark, at).read().withColumnRenamed("item", "word")
    threshold = F.col("total") / one_in
    return summary.filter(F.col("estimate") >= threshold * (1 - 1 / _SUMMARY_HEADROOM))
