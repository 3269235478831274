"""Tests for the corpus pipeline on a synthetic corpus with cases injected for each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyflow.llm.frames import materialize
from tallyflow.llm.tables import tokenizer_file
from tests.llm.made_up import DOC_SCHEMA, generate_prose
from tests.support import deliver, create_dataframe, collect_sorted_rows

SCHEMA = f"{DOC_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"
PASSAGE = generate_prose(100, 55)
QUESTION = generate_prose(101, 20)
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 90) for doc_id in range(4)} | {
    4: generate_prose(4, 5000)
}
OTHER_LANGUAGE_DOCS = {
    doc_id: generate_prose(doc_id, 90, "sch ung ei ver ge ach")
    for doc_id in range(5, 9)
}
INJECTED_DOCS = {
    10: None,
    11: "12 345",
    12: CLEAN_DOCS[0],
    13: f"{CLEAN_DOCS[1]} kalo",
    14: f"{generate_prose(14, 70)}\n{PASSAGE}",
    15: f"{PASSAGE}\n{generate_prose(15, 70)}",
    16: PASSAGE,
    17: f"{generate_prose(17, 70)} {QUESTION.upper()}",
    None: generate_prose(18, 70),
}
EXPECTED_DOCS = (
    CLEAN_DOCS
    | OTHER_LANGUAGE_DOCS
    | {
        14: f"{generate_prose(14, 70)}\n",
        15: generate_prose(15, 70),
        None: INJECTED_DOCS[None],
    }
)
ROWS = [
    (
        doc_id,
        text,
        "bb" if doc_id in OTHER_LANGUAGE_DOCS else "aa" if doc_id else None,
        None,
        len(text or ""),
    )
    for doc_id, text in [
        *(CLEAN_DOCS | OTHER_LANGUAGE_DOCS | INJECTED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
    ]
]


def write_input_folder(tmp_path, rows) -> str:
    deliver(tmp_path / "documents.parquet", rows, SCHEMA)
    deliver(
        tmp_path / "benchmark.parquet", [(1, QUESTION)], "item_id BIGINT, text STRING"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_docs_and_preserves_columns(spark, tmp_path):
    extra_columns = (
        "row",
        "id",
        "kept",
        "rejected",
        "contaminated",
        "kept_text",
        "n_words",
        "length",
    )
    docs_df = create_dataframe(spark, ROWS, SCHEMA).withColumns(
        dict.fromkeys(extra_columns, F.lit("own"))
    )
    data_dir = write_input_folder(tmp_path, [])
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append([doc_id for (doc_id,) in collect_sorted_rows(dropped_df)])
        docs_df = output_df
    assert dropped_ids == [[10, 11], [2, 12, 13], [16], [17]]
    remaining_docs = {
        doc_id: values
        for doc_id, *values in collect_sorted_rows(
            docs_df, "doc_id", "text", "n_chars", *extra_columns
        )
    }
    assert remaining_docs == {
        doc_id: [text, len(text), *["own"] * len(extra_columns)]
        for doc_id, text in EXPECTED_DOCS.items()
    }


@pytest.mark.parametrize(
    "rows, survivors", [(ROWS, EXPECTED_DOCS), ([], {})], ids=["planted", "empty"]
)
def test_pipeline_packs_tokens_of_retained_docs(spark, tmp_path, rows, survivors):
    pieces_df = corpus_pipeline.run(spark, write_input_folder(tmp_path, rows))
    tokens_by_doc = {}
    for doc_id, _, token_bytes in collect_sorted_rows(
        pieces_df, "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(token_bytes, "<u4"))
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert tokens_by_doc == {
        doc_id: [*encode(text).ids, 0] for doc_id, text in survivors.items()
    }
