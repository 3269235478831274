"""Test every operator on synthetic edge-case rows, column name conflicts and empty input."""

import re

import pytest
from pyspark.sql import functions as F

from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.html_extraction import extract_main_text
from tallyflow.llm.language import identify_language
from tallyflow.llm.licenses import scan_licenses
from tallyflow.llm.near_dedup import group_near_duplicates
from tallyflow.llm.quality import apply_quality_rules
from tallyflow.llm.substring_dedup import remove_repeated_passages
from tallyflow.llm.suffix_dedup import remove_earlier_strings
from tallyflow.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import create_dataframe

# The content each operator should detect appears only at the very end of LONG_TEXT.
SHARED = generate_prose(1, 60)
ONCE = generate_prose(2, 60)
FILLER_TEXT = generate_prose(3, 100_000)
LONG_TEXT = f"{FILLER_TEXT} {SHARED} All rights reserved, numbskull."
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, SHARED),
    (11, LONG_TEXT),
    (12, ONCE),
    (12, ONCE),
    (12, generate_prose(4, 60)),
    (None, SHARED),
    (None, None),
]
CONFLICTING_COLUMNS = (
    "id variant start end hash n words window node size bucket row key found spans shard a.b"
).split()


def contamination(docs):
    items = create_dataframe(
        docs.sparkSession, [(7, SHARED)], "item_id INT, text STRING"
    )
    return find_contamination(docs, items)


def language(docs):
    return identify_language(docs, {"z": "z", "a": ONCE})


def main_text(docs):
    pages = docs.withColumn("html", F.concat(F.lit("<main>"), "text"))
    return extract_main_text(pages).withColumn("n_chars", F.length("text"))


# Each entry: (operator, output expression, expected values for [long text, duplicate row, null ID]).
OPERATORS = {
    "suffix array": (remove_earlier_strings, "size(removed_spans)", [1, 0, 1]),
    "substrings": (remove_repeated_passages, "size(removed_spans)", [1, 0, 1]),
    "near duplicates": (group_near_duplicates, "component_id", [11, 12, 10]),
    "decontamination": (contamination, "n_hit", [60, 0, 60]),
    "quality": (apply_quality_rules, "n_words", [100_064, 60, 60]),
    "licenses": (scan_licenses, "size(licenses)", [1, 0, 0]),
    "html": (main_text, "n_chars", [len(LONG_TEXT), len(ONCE), len(SHARED)]),
    "language": (language, "lang_pred", ["a"] * 3),
    "toxicity": (
        lambda docs: score_toxicity(docs, ToxicityModel.of_terms(["numbskull"])),
        "n_terms",
        [1, 0, 0],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, output_expr, (expected_long, expected_duplicate, expected_null_id) = (
        OPERATORS[name]
    )
    output_column = re.findall(r"\w+", output_expr)[-1]
    # Intentionally invalid UTF-8.
    corrupt = spark.sql("SELECT 20L AS doc_id, CAST(X'61FF20E2' AS STRING) AS text")
    docs = make_corpus(spark, ROWS).union(corrupt).withColumn("given", F.hash("text"))
    docs = docs.select(
        "*",
        *(
            F.lit("own").alias(column)
            for column in [*CONFLICTING_COLUMNS, output_column]
        ),
    )

    result = operator(docs)
    assert len(set(result.columns)) == len(result.columns)
    passthrough_values = F.array(*(f"`{column}`" for column in CONFLICTING_COLUMNS))
    known_hashes = F.array(*(F.hash(F.lit(text)) for text in (LONG_TEXT, ONCE, SHARED)))
    text_index = F.array_position(known_hashes, F.col("given")) - 1
    rows = result.select(
        "doc_id", text_index, F.expr(output_expr), passthrough_values
    ).collect()
    assert len(rows) == len(ROWS) + 1 and all(set(row[3]) == {"own"} for row in rows)
    for key, expected in {
        (11, 0): [expected_long],
        (12, 1): [expected_duplicate] * 2,
        (None, 2): [expected_null_id],
    }.items():
        assert [row[2] for row in rows if row[:2] == key] == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_expr, _ = OPERATORS[name]
    assert operator(make_corpus(spark, [])).selectExpr(output_expr).collect() == []
