"""Test corpus queries on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyflow.llm import queries, queries_sql
from tallyflow.llm.command import run_job
from tallyflow.llm.tables import tokenizer_file
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id
from tests.support import assert_matches_sql, collect_sorted_rows


def column(sample_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.minhash_near_dedup, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.substring_dedup, queries_sql.WORDS_OUTSIDE_REPEATS),
        (queries.decontamination, queries_sql.BENCHMARK_HITS),
    ],
    ids=["near duplicates", "substrings", "decontamination"],
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_suffix_array_dedup(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force.earlier_strings(
            texts.items(), 100
        ).items()
        for size in [len((texts[doc_id] or "").encode())]
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == expected
    )


def test_quality_rules(spark, sample_dir, texts):
    rows = collect_sorted_rows(queries.quality_rules(spark, sample_dir))
    expected = [
        (doc_id, *brute_force.quality_measures(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert [row[:6] for row in rows] == expected
    labels = column(sample_dir, "labels", "quality")
    predictions = {row[0]: row[7] for row in rows if row[1] >= 20 and row[0] in labels}
    assert (
        np.mean([predictions[doc_id] == labels[doc_id] for doc_id in predictions])
        > 0.98
    )


def test_toxicity_predictions_on_held_out_documents(spark, sample_dir):
    results = collect_by_id(
        queries.toxicity(spark, sample_dir), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _) in results.items()
    )
    labels = column(sample_dir, "labels", "toxic")
    pairs = [
        (results[doc_id][1], toxic)
        for doc_id, toxic in labels.items()
        if results[doc_id][0]
    ]
    assert pairs.count((1, 1)) > pairs.count((0, 1)) and pairs.count(
        (1, 0)
    ) < 0.05 * len(pairs)


def test_language_id_on_held_out_documents(spark, sample_dir, texts):
    results = collect_by_id(
        queries.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in results.items()
    )
    assert all(0 <= score <= 1 for *_, score in results.values())
    langs = column(sample_dir, "documents", "lang")
    eval_ids = [
        doc_id
        for doc_id, row in results.items()
        if row[0] and langs[doc_id] and texts[doc_id]
    ]
    assert np.mean([results[doc_id][1] == langs[doc_id] for doc_id in eval_ids]) > 0.98


def test_best_fit_packing(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    rows = collect_sorted_rows(queries.best_fit_packing(spark, sample_dir))
    sequence_lengths = {}
    assert [row[:5] for row in rows] == expected
    for sequence_id, offset, length in sorted((row[5], row[6], row[3]) for row in rows):
        assert sequence_lengths.get(sequence_id, 0) == offset <= 2048 - length
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def test_html_extraction_returns_article_text(spark, sample_dir):
    def extract_article_text(page):
        article_html = re.search(
            "<article>(.*)</article>", page or "<article></article>", re.S
        )[1]
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.sub("</?b>", "", article_html))
            ).split()
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in column(sample_dir, "pages", "html").items()
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.html_extraction(spark, sample_dir), "page_id", "text"
            )
        )
        == expected
    )


def test_license_scan_finds_every_notice(spark, sample_dir, texts):
    notice_pattern = re.compile(
        "All rights reserved|Released under|icensed under", re.I
    )
    rows = collect_sorted_rows(
        queries.license_scan(spark, sample_dir), "doc_id", "start", "end"
    )
    assert {doc_id for doc_id, *_ in rows} == set(texts)
    assert [
        doc_id
        for doc_id, start, end in rows
        if end and notice_pattern.search(texts[doc_id][start:end])
    ] == [
        doc_id
        for doc_id in sorted(texts)
        for _ in notice_pattern.findall(texts[doc_id] or "")
    ]


def test_cli_writes_report_and_rejects_existing_output(
    spark, sample_dir, texts, tmp_path
):
    jobs = {"licenses": queries.license_scan, "pages": queries.html_extraction}
    arguments = ["licenses", "--data", sample_dir, "--output", str(tmp_path / "report")]
    run_job(jobs, arguments)
    assert set(pq.read_table(tmp_path / "report")["doc_id"].to_pylist()) == set(texts)
    with pytest.raises(SystemExit):
        run_job(jobs, arguments)
