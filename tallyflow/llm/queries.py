"""Queries that run each operator on a whole corpus, given a SparkSession and a data directory.

The directory contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
Results are compact reports, with digests in place of an operator's text or token output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.frames import WORD, text_or_empty
from tallyflow.llm.html_extraction import extract_main_text
from tallyflow.llm.language import identify_language, learn_dictionaries
from tallyflow.llm.licenses import scan_licenses
from tallyflow.llm.near_dedup import group_near_duplicates
from tallyflow.llm.packing import assign_slots, split_into_pieces
from tallyflow.llm.quality import apply_quality_rules
from tallyflow.llm.substring_dedup import remove_repeated_passages
from tallyflow.llm.suffix_dedup import remove_earlier_strings
from tallyflow.llm.tables import read_corpus, read_table, tokenizer_file
from tallyflow.llm.toxicity import learn_toxicity, score_toxicity


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also start earlier in the corpus, and report the removals."""
    deduplicated = remove_earlier_strings(_read_texts(spark, data_dir), min_bytes=100)
    n_removed = _total_span_length("removed_spans")
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    held_out = _fold_id(5) == 0
    docs = _read_texts(spark, data_dir)
    model = learn_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_terms",
        "n_mentions",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return each piece's position."""
    pieces = split_into_pieces(_read_texts(spark, data_dir), tokenizer_file())
    return assign_slots(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and `kept` flag."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text", "clean_text")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = _read_texts(spark, data_dir)
    return group_near_duplicates(docs, shingle_words=3, threshold=0.85).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once, and report the removals per document."""
    normalized_text = F.array_join(
        F.regexp_extract_all("kept_text", F.lit(WORD), 0), " "
    )
    return remove_repeated_passages(_read_texts(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, or one with null license fields if a document has none."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", F.inline_outer("licenses")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on two thirds of the corpus."""
    held_out = _fold_id(3) == 1
    dictionaries = learn_dictionaries(read_corpus(spark, data_dir).filter(~held_out))
    predictions = identify_language(_read_texts(spark, data_dir), dictionaries)
    score = F.col("margin").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "rejected"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matched items."""
    items = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(_read_texts(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    """Hash `doc_id` to a fold that is stable across runs and corpus sizes."""
    return F.crc32(text_or_empty("doc_id")) % n_folds


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
