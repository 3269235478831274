"""Test the three deduplication operators against brute-force references on synthetic texts."""

import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tallyflow.llm import near_dedup, suffix_dedup
from tallyflow.llm.minmax import parity_bitmap, shingle_sets
from tallyflow.llm.near_dedup import group_near_duplicates
from tallyflow.llm.substring_dedup import remove_repeated_passages
from tallyflow.llm.suffix_dedup import remove_earlier_strings
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_overlapping_docs,
    generate_prose,
)
from tests.support import create_dataframe, collect_sorted_rows


@pytest.mark.parametrize(
    "width, alphabet, longest", [(1, "abcé", 4), (9, "ab", 25), (100, "aé ", 150)]
)
def test_removes_previously_seen_substrings(spark, width, alphabet, longest):
    docs = generate_overlapping_docs(width, 80, alphabet, longest) + [
        (600, "a" * 300),
        (601, "xyz" * 90),
    ]
    result = remove_earlier_strings(make_corpus(spark, docs), width)
    assert collect_by_id(
        result, "removed_spans", "kept_bytes"
    ) == brute_force.earlier_strings(docs, width)


def test_keeps_duplicate_one_byte_below_min_length(spark):
    shared = generate_prose(1, 40)[:100]
    docs = [shared, f"<{shared[:99]}>", f"[{shared}]", shared[:50], shared[50:]]
    spans = collect_by_id(
        remove_earlier_strings(make_corpus(spark, docs)), "removed_spans"
    )
    assert spans == {0: ([],), 1: ([],), 2: ([(1, 101)],), 3: ([],), 4: ([],)}


def test_deduplicates_frequent_substring_across_buckets_and_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKETS", 12)
    docs = [(-i, f"{i:02x}one shared line{i % 7}{i % 5}") for i in range(250)]
    result = remove_earlier_strings(
        make_corpus(spark, docs), min_bytes=15, bucket_windows=60
    )
    assert collect_by_id(
        result, "removed_spans", "kept_bytes"
    ) == brute_force.earlier_strings(docs, 15)


def collect_spans_and_words(df) -> dict:
    rows = collect_by_id(df, "removed_spans", "kept_text").items()
    return {doc_id: (spans, brute_force.words(text)) for doc_id, (spans, text) in rows}


@pytest.mark.parametrize(
    "width, longest, broadcast_bytes", [(1, 9, 10**6), (6, 60, 0), (35, 300, 150_000)]
)
def test_removes_repeated_passages_regardless_of_broadcast_threshold(
    spark, width, longest, broadcast_bytes
):
    docs = generate_overlapping_docs(width, 60, "aé  \n", longest) + [
        (600, "a " * 700),
        (601, "x y z " * 13),
    ]
    docs += [(1000 + i, f"{i % 50} {generate_prose(0, width)} {i}") for i in range(90)]
    result = remove_repeated_passages(
        make_corpus(spark, docs),
        width,
        shard_words=500,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_spans_and_words(result) == brute_force.repeated_passages(docs, width)


def test_splits_skewed_shard_across_tasks(spark):
    docs = [(i, f"{generate_prose(i, 3)} {generate_prose(0, 12)}") for i in range(60)]
    result = remove_repeated_passages(
        make_corpus(spark, docs), 8, shard_words=5, broadcast_bytes=0
    )
    assert collect_spans_and_words(result) == brute_force.repeated_passages(docs, 8)


def test_removes_reference_passages_but_keeps_internal_duplicates(spark):
    all_docs = generate_overlapping_docs(3, 70, "ab  ", 60)
    docs = all_docs[::2] + [(700, "x y " * 20)]
    reference = all_docs[1::2]
    result = remove_repeated_passages(
        make_corpus(spark, docs), 7, make_corpus(spark, reference)
    )
    assert collect_spans_and_words(result) == brute_force.repeated_passages(
        docs, 7, reference
    )


def test_preserves_whitespace_around_removed_passage(spark):
    docs = [" Title\n\na b c\nend\n", "a\tb  c", " untouched \n text "]
    actual = collect_by_id(
        remove_repeated_passages(make_corpus(spark, docs), 3), "n_words", "kept_text"
    )
    assert actual == {0: (5, " Title\n\nend\n"), 1: (3, ""), 2: (2, docs[2])}


def generate_near_duplicates(seed: int, n_docs: int, n_words: int) -> list[str]:
    """Generate texts that each differ from an earlier one by up to three words."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, n_words).split()]
    for _ in range(n_docs):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(n_words)] = f"new{rng.randrange(5)}"
        texts.append(words)
    return list(map(" ".join, texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_components_match_all_pairs_comparison(spark, width, threshold):
    texts = [
        *generate_near_duplicates(1, 120, 70),
        *generate_near_duplicates(2, 60, 45),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["ONE", "É", "é", "a b", "A\nB"]
    docs = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    result = group_near_duplicates(make_corpus(spark, docs), width, threshold)
    assert collect_by_id(result, "n_shingles", "component_id", "kept") == {
        doc_id: (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in brute_force.near_duplicates(
            docs, width, threshold
        ).items()
    }


def test_transitive_matches_at_exact_threshold_form_one_component(spark, sliced_keys):
    def make_text(start):
        return " ".join(f"w{i}" for i in range(start, start + 39))

    # Adjacent documents share 34 of 40 shingles, but the last two share only 33 of 41.
    docs = [*map(make_text, range(0, 30, 3)), make_text(31)]
    components = collect_by_id(
        group_near_duplicates(make_corpus(spark, docs), 3, 0.85), "component_id"
    )
    assert components == {i: (0 if i < 10 else 10,) for i in range(11)}


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    original, counts = near_dedup._confirmed, []

    def spy(pairs, *args):
        counts.append(pairs.distinct().count())
        return original(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy)
    return counts


def test_finds_non_pivot_edges_with_few_comparisons(spark, compared):
    rng = random.Random(5)
    base_words = generate_prose(5, 100).split()
    # Drop a few words from the same base text so that most pairs are near the threshold.
    gaps = [set(rng.sample(range(100), rng.randint(1, 4))) for _ in range(150)]
    texts = [
        " ".join(word for i, word in enumerate(base_words) if i not in gap)
        for gap in gaps
    ]
    texts.append("the pivot of the only bucket, which is like none of the others")
    shingles_by_node = {
        b"%d" % i: shingles
        for i, shingles in enumerate(shingle_sets(pa.array(texts), 3))
    }
    bucket_rows = [
        (0, node, len(shingles), int(node))
        for node, shingles in shingles_by_node.items()
    ]
    shingle_rows = [
        (node, shingles.tobytes(), parity_bitmap(shingles))
        for node, shingles in shingles_by_node.items()
    ]
    components = near_dedup._find_components(
        create_dataframe(
            spark,
            bucket_rows,
            "bucket BIGINT, node BINARY, size BIGINT, centrality BIGINT",
        ),
        create_dataframe(
            spark, shingle_rows, "node BINARY, shingles BINARY, bitmap ARRAY<BIGINT>"
        ),
        Fraction(85, 100),
    )
    labels = dict(collect_sorted_rows(components))
    actual = [labels.get(node, node) for node in shingles_by_node]
    expected = brute_force.near_duplicates(enumerate(texts), 3, 0.85)
    assert list(map(actual.index, actual)) == [
        component_id for _, component_id in expected.values()
    ]
    assert compared[0] == 0 and sum(compared) < len(texts) * math.log2(len(texts))


def test_comparison_count_is_linear_for_large_groups(spark, compared):
    copies = [f"{generate_prose(1, 80)} own{i}" for i in range(600)]
    boilerplate = [
        f"{generate_prose(2, 80)} own{i} {generate_prose(9 + i, 14)}"
        for i in range(600)
    ]
    result = group_near_duplicates(
        make_corpus(spark, copies + boilerplate + copies[:1] * 600)
    )
    assert result.filter("kept").count() == 601
    assert compared[0] < 10 * 1200 and compared[1] == 0
