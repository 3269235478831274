"""Word statistics for a log of text lines. Record keys are ignored; lines are not deduplicated."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.instants import utc_date
from tallyflow.functions.text import adjacent_pairs, nonempty_words, split_words
from tallyflow.operators.graph import weighted_page_rank
from tallyflow.operators.ranking import top_rows_per_group
from tallyflow.operators.records import flat_map_values
from tallyflow.operators.screening import first_true
from tallyflow.operators.sketches import distinct_estimate, distinct_sketch
from tallyflow.sources.scratch import materialize

FATAL = ("null_value",)


def screen_lines(lines: DataFrame) -> DataFrame:
    """Add the quarantine `reason`. Only null lines are rejected."""
    return lines.withColumn(
        "reason", first_true(null_value=F.col("record_value").isNull())
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per `word` with its position `pos`, including empty words."""
    words = flat_map_values(lines, split_words(F.col("record_value")))
    return words.withColumnRenamed("record_value", "word")


def tokenize_nonempty(lines: DataFrame) -> DataFrame:
    """Tokenize the lines and drop empty words."""
    return tokenize(lines).filter(F.col("word") != "")


def count_words(words: DataFrame, *group_columns: Column) -> DataFrame:
    """Count the occurrences `n` of each `word`, optionally also grouping by `group_columns`."""
    return words.groupBy(*group_columns, "word").agg(F.count("*").alias("n"))


def extract_bigrams(lines: DataFrame) -> DataFrame:
    """Pair each non-empty `word` with the `next_word` on the same line."""
    words = lines.select(nonempty_words(F.col("record_value")).alias("words"))
    return words.select(
        F.inline(adjacent_pairs(F.col("words"))).alias("word", "next_word")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return each bigram's count `n` and its `share` of all bigrams with the same first word."""
    pairs = (
        extract_bigrams(lines).groupBy("word", "next_word").agg(F.count("*").alias("n"))
    )
    pairs = materialize(pairs)
    # Use a join to avoid a skewed window: a common word is followed by most of the vocabulary.
    totals = materialize(pairs.groupBy("word").agg(F.sum("n").alias("total")))
    share = F.col("n") / F.col("total")
    return pairs.join(totals, "word").select(
        "word", "next_word", "n", share.alias("share")
    )


def rank_words(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each word's PageRank `score` on the word adjacency graph, as in TextRank."""
    edges = extract_bigrams(lines).toDF("source", "target")
    return weighted_page_rank(edges, iterations).withColumnRenamed("node", "word")


def trending(lines: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top words by day-over-day `growth`, (n + 1) / (n_before + 1)."""
    daily = count_words(tokenize_nonempty(lines), _log_day())
    window = Window.partitionBy("word").orderBy("log_day")
    seen_yesterday = F.lag("log_day").over(window) == F.date_sub("log_day", 1)
    previous_count = F.when(seen_yesterday, F.lag("n").over(window)).otherwise(0)
    growth = (F.col("n") + 1) / (F.col("n_before") + 1)
    scored = daily.withColumn("n_before", previous_count).withColumn("growth", growth)
    ranked = top_rows_per_group(
        scored, "log_day", [F.desc("growth"), F.desc("n"), "word"], per_day
    )
    return ranked.select("log_day", "place", "word", "n", "n_before", "growth")


def daily_vocabularies(lines: DataFrame) -> DataFrame:
    """Aggregate exact word `occurrences` and a compact distinct-count `sketch` per `log_day`."""
    return (
        tokenize(lines)
        .groupBy(_log_day())
        .agg(F.count("*").alias("occurrences"), distinct_sketch("word").alias("sketch"))
    )


def vocabulary_between(daily: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Roll up `daily_vocabularies` into occurrences and distinct words for an inclusive range."""
    return daily.filter(F.col("log_day").between(start_date, end_date)).agg(
        *_vocabulary_aggregates()
    )


def vocabulary_by_span(daily: DataFrame) -> DataFrame:
    """Return occurrences and distinct words per day, plus a total row with `span` 'all'."""
    days = daily.groupBy(F.col("log_day").cast("string").alias("span")).agg(
        *_vocabulary_aggregates()
    )
    return days.union(daily.agg(F.lit("all"), *_vocabulary_aggregates()))


def _vocabulary_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("occurrences")).alias("occurrences"),
        distinct_estimate("sketch").alias("distinct_words"),
    ]


def _log_day() -> Column:
    return utc_date(F.unix_millis("record_ts")).alias("log_day")
