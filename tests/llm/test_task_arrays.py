"""Test executor-side array algorithms against reference implementations on generated input."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import arrays, fingerprints
from tallyflow.llm.arrays import Texts, Words
from tallyflow.llm.fuzzy import LexiconTrie, allowed_edits
from tallyflow.llm.licenses import align_local
from tallyflow.llm.minmax import Banding, signatures
from tallyflow.llm.multikey import suffix_ranks
from tallyflow.llm.packing import plan_best_fit
from tallyflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force

no_deadline = settings(deadline=None, database=None)
PASSAGES = st.lists(
    st.lists(st.sampled_from("abc"), max_size=12).map(" ".join), max_size=5
)


def split_words(texts: list) -> Words:
    return Words.between_spaces(Texts.of(pa.array(texts, pa.string())))


@no_deadline
@given(st.lists(st.none() | st.text("aé \t\n\x0b\x1c\xa0", max_size=8), max_size=6))
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.between_spaces(Texts.of(pa.array(["skipped", *texts])[1:]))
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    words_per_text = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_per_text == list(map(brute_force.words, texts))


def test_words_split_on_unicode_punctuation():
    texts = Texts.of(pa.array(["«Élan», “ST*R”…x* 中文。end", "*a"]))
    words = Words.between_punctuation(texts, joiners=b"*")
    assert words.vocabulary.take(words.codes).to_pylist()[:5] == [
        "élan",
        "st*r",
        "x",
        "中文",
        "end",
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_cover_the_same_positions(spans):
    text_ids, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (text_id, *span)
        for text_id in range(3)
        for span in brute_force.positions_to_spans(
            {
                start + offset
                for span_text_id, start, size in spans
                if span_text_id == text_id
                for offset in range(size)
            }
        )
    ]
    assert list(zip(*arrays.merge_spans(text_ids, starts, starts + sizes))) == expected


@no_deadline
@given(
    st.lists(st.text("ab", max_size=30), max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_equal_windows_have_equal_anchors_regardless_of_block_size(
    texts, anchor_width, max_offset
):
    width = anchor_width + max_offset
    data = Texts.of(pa.array(texts, pa.string()))
    runs = list(zip(*fingerprints.winnow(*data, width, anchor_width)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fingerprints, "_BLOCK", 3)
        assert list(zip(*fingerprints.winnow(*data, width, anchor_width))) == runs

    positions, anchors = [], {}
    for text_id, run_start, n_windows, anchor, fingerprint in runs:
        for start in range(run_start, run_start + n_windows):
            window_anchor = (anchor - start, fingerprint)
            assert 0 <= anchor - start <= max_offset
            assert (
                anchors.setdefault(texts[text_id][start : start + width], window_anchor)
                == window_anchor
            )
            positions.append((text_id, start))
    window_counts = (len(text) - width + 1 for text in texts)
    assert positions == [
        (text_id, start)
        for text_id, count in enumerate(window_counts)
        for start in range(count)
    ]


@no_deadline
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=25, max_size=90),
    st.integers(1, 20),
)
def test_multikey_quicksort_ranks_match_builtin_sort(data, depth):
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(np.array(data, np.uint8), starts, depth, starts % 2)
    assert ranks.tolist() == [sorted(keys).index(key) for key in keys]


@no_deadline
@given(PASSAGES, PASSAGES, st.integers(0, 31))
def test_matching_statistics_equal_longest_repeated_suffix_lengths(
    passages, other_passages, repeat_mask
):
    is_repeated = np.array([repeat_mask >> i & 1 for i in range(len(passages))], bool)
    counts = Counter(
        window
        for text, repeated in zip(passages, is_repeated)
        for width in range(1, 13)
        for window in brute_force.windows(text.split(), width) * (1 + repeated)
    )
    expected = [
        max(
            (n for n in range(1, end + 1) if counts[tuple(words[end - n : end])] > 1),
            default=0,
        )
        for words in map(str.split, passages + other_passages)
        for end in range(1, len(words) + 1)
    ]
    automaton = SuffixAutomaton.build(split_words(passages), is_repeated)
    assert (
        automaton.matching_statistics(split_words(passages + other_passages)).tolist()
        == expected
    )


@no_deadline
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), unique=True, max_size=8),
    st.lists(st.text("aéx", min_size=1, max_size=14), max_size=20),
)
def test_fuzzy_match_finds_nearest_term(terms, words):
    def find_nearest(word):
        candidates = [
            (brute_force.edit_distance(word, term), i) for i, term in enumerate(terms)
        ]
        return min(
            (
                (distance, i)
                for distance, i in candidates
                if distance <= allowed_edits(terms[i])
            ),
            default=None,
        )

    matches = zip(*LexiconTrie(terms).nearest(words))
    assert [(distance, i) if i >= 0 else None for i, distance in matches] == list(
        map(find_nearest, words)
    )


@pytest.mark.parametrize(
    "term", ["abca", "abcab", "abcabbca", "abcabbcaa", "aaabacaabbc"]
)
def test_fuzzy_match_handles_edits_at_any_position(term):
    def generate_single_edits(word: str) -> set[str]:
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        return {
            left + inserted + right
            for left, right in splits
            for inserted in ("", "a", "b", "é")
        }

    words = sorted(
        {
            edit2
            for edit1 in generate_single_edits(term)
            for edit2 in generate_single_edits(edit1)
        }
    )
    distances = [brute_force.edit_distance(word, term) for word in words]
    actual = [
        distance if i == 0 else None
        for i, distance in zip(*LexiconTrie([term]).nearest(words))
    ]
    assert actual == [
        distance if distance <= allowed_edits(term) else None for distance in distances
    ]


@no_deadline
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=12)] * 2)
def test_full_band_alignment_matches_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        match_score = 2 if template[i] == text[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    score, pairs = align_local(
        np.array(template), np.array(text), -len(template), len(text)
    )
    assert score == scores.max()
    assert (
        all(template[i] == text[j] for i, j in pairs)
        and (np.diff(pairs, axis=0) > 0).all()
    )


@no_deadline
@given(st.lists(st.integers(1, 12), max_size=60))
def test_histogram_packing_plan_matches_best_fit_decreasing(lengths):
    sequence_lengths, ranks = Counter(), Counter()
    for slots in plan_best_fit(Counter(lengths), 12):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.count
        for index in range(slots.count):
            sequence_id = slots.first_sequence + index // slots.each
            assert (
                sequence_lengths[sequence_id]
                == slots.first_offset + index % slots.each * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_decreasing(
        lengths, 12
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(plan_best_fit(histogram, 2048)) < 20_000


def test_min_max_signatures_estimate_similarity_without_bias():
    rng, estimates = np.random.default_rng(0), []
    for _ in range(400):
        members = rng.integers(0, 2**64, 10, np.uint64)
        signature_a, signature_b = signatures(
            [members[:8], members[2:]], permutations=32
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert np.var(estimates) < 0.6 * 0.4 / 64


@pytest.mark.parametrize("threshold, size", [(0.8, 5), (0.85, 20), (0.85, 400)])
def test_sets_at_similarity_threshold_share_lsh_bucket(threshold, size):
    banding = Banding.for_threshold(threshold, miss_rate=1e-6)
    rng = np.random.default_rng(0)
    supersets = list(rng.integers(0, 2**64, (2000, size), np.uint64))
    subsets = [members[: round(threshold * size)] for members in supersets]
    band_matches = banding.buckets(supersets) == banding.buckets(subsets)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(threshold**banding.rows, abs=0.01)
