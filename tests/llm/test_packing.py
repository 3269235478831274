"""Tests for sequence packing and token round trips on synthetic documents."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm import encoding
from tallyflow.llm.packing import assemble_sequences, assign_slots, split_into_pieces
from tallyflow.llm.tables import tokenizer_file
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import create_dataframe, collect_sorted_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "́", "Σ", "İ", "<|endoftext|>", "a", ".", "1"]
)


@pytest.mark.parametrize(
    "name, is_wordwise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_tokenizer_ids(monkeypatch, name, is_wordwise):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 2_000)
    encoder = encoding.Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert encoder.is_wordwise == is_wordwise

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), max_size=4
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *(generate_prose(i, i % 37) for i in range(150)),
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
    ]
    assignments = assign_slots(
        split_into_pieces(make_corpus(spark, texts), tokenizer_file(), 32), 32
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(assignments), "sequence_id", "ids")
    )
    pieces = collect_sorted_rows(
        assignments, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )

    restored = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in pieces:
        assert start == 32 * piece == len(restored[doc_id])
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert list(restored.values()) == expected
    expected_lengths = brute_force.best_fit_decreasing(
        [piece[3] for piece in pieces], 32
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == expected_lengths


def test_assigns_distinct_slots_to_duplicate_rows_and_preserves_columns(spark):
    pieces = create_dataframe(
        spark, [(3, "x", "y", 9)] * 5, "length INT, rank STRING, row STRING, offset INT"
    )
    expected_slots = [(0, 0), (0, 3), (1, 0), (1, 3), (2, 0)]
    assert collect_sorted_rows(assign_slots(pieces, 7)) == [
        (3, "x", "y", *slot) for slot in expected_slots
    ]


@pytest.mark.parametrize("length", [None, 0, 8])
def test_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 7"):
        assign_slots(create_dataframe(spark, [(length,)], "length INT"), 7)
