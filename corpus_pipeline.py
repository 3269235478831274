"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All
stages except the last preserve the input schema. See `tallyflow.llm` for the handling of null,
empty and duplicate rows, ties and extra columns. Empty input produces empty output.

    python corpus_pipeline.py --data FOLDER --output FOLDER
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.command import run_job
from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.frames import KEY, key_columns, materialize_and_clean_up
from tallyflow.llm.language import identify_language, learn_dictionaries
from tallyflow.llm.near_dedup import group_near_duplicates
from tallyflow.llm.packing import assign_slots, split_into_pieces
from tallyflow.llm.substring_dedup import remove_repeated_passages
from tallyflow.llm.tables import read_corpus, read_table, tokenizer_file


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using `lang` as training labels."""
    classified = identify_language(_pack_rows(docs), learn_dictionaries(docs))
    return classified.filter(~F.col("rejected")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row per near-duplicate group: the one with the smallest `doc_id`."""
    deduplicated = group_near_duplicates(_pack_rows(docs)).filter("kept")
    # Check for duplicate IDs first to avoid shuffling the text again when there are none.
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        deduplicated = deduplicated.select(*key_columns(), "row").dropDuplicates(KEY)
    return deduplicated.select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words and drop documents left blank as a result."""
    deduplicated = remove_repeated_passages(_pack_rows(docs))
    is_unchanged = F.size("removed_spans") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered = deduplicated.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return filtered.withColumn("row", row).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the `benchmark` table in `sf_dir`."""
    scored = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scored.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token `ids` and assign them slots in 2048-token sequences."""
    packed = assign_slots(split_into_pieces(docs, tokenizer_file()))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and deleted once
    the next stage has read it and written its own output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and copy all columns to a `row` struct so none is overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    run_job({"pipeline": run})
