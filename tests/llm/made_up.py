"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

DOC_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "É é 中文 😀 no\xa0break",
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ra ti vo be da fu gi"
) -> str:
    """Generate sentences of pseudowords built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def generate_overlapping_docs(
    seed: int, n_docs: int, alphabet: str, max_affix_length: int
) -> list[tuple[int, str]]:
    """Generate documents over a small alphabet that share randomly copied substrings."""
    rng, texts = random.Random(seed), [""]
    for _ in range(n_docs):
        source = rng.choice(texts)
        start = rng.randint(0, len(source))
        affixes = [
            "".join(rng.choices(alphabet, k=rng.randint(0, max_affix_length)))
            for _ in range(2)
        ]
        texts.append(
            source[start : start + rng.randint(0, 2 * max_affix_length)].join(affixes)
        )
    texts += [*rng.choices(texts, k=5), *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_corpus(spark: SparkSession, docs) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts numbered from 0."""
    rows = [doc if isinstance(doc, tuple) else (i, doc) for i, doc in enumerate(docs)]
    return create_dataframe(spark, rows, DOC_SCHEMA).coalesce(2)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` as tuples keyed by `doc_id`, converting struct arrays to lists of tuples."""

    def structs_to_tuples(value):
        if isinstance(value, list):
            return list(map(structs_to_tuples, value))
        return tuple(value.values()) if isinstance(value, dict) else value

    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {
        row["doc_id"]: tuple(structs_to_tuples(row[name]) for name in columns)
        for row in rows
    }
