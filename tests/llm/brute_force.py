"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def earlier_strings(docs, width: int) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data, removed = (text or "").encode(), set()
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                removed.update(range(i, i + width))
            seen.add(data[i : i + width])
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        result[doc_id] = positions_to_spans(removed), kept_bytes
    return result


def repeated_passages(docs, width: int, reference=None) -> dict:
    """Return the removed spans and remaining words for each document ID."""
    sources, min_count = (docs, 2) if reference is None else (reference, 1)
    counts = Counter(
        ngram for _, text in sources for ngram in windows(words(text), width)
    )
    result = {}
    for doc_id, text in docs:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, width))
            if counts[ngram] >= min_count
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        result[doc_id] = positions_to_spans(removed), [
            w for i, w in enumerate(tokens) if i not in removed
        ]
    return result


def near_duplicates(docs, width: int, threshold: float) -> dict:
    """Return each document's shingle count and the smallest ID in its connected component."""
    shingles = {}
    for doc_id, text in docs:
        tokens = words(ascii_lower(text))
        shingles[doc_id] = (
            set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
    min_jaccard = Fraction(str(threshold))
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_jaccard * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def contamination(docs, items, width: int, containment: float = 1.0) -> dict:
    """Return each document's word count, matched word count and matched benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def is_match(ngram, candidate):
        pairs = list(
            zip(*(windows(side, min(3, len(ngram))) for side in (ngram, candidate)))
        )
        return sum(left == right for left, right in pairs) >= Fraction(
            str(containment)
        ) * len(pairs)

    benchmark_ngrams = [
        (item_id, ngram)
        for item_id, text in items
        if (tokens := tokenize(text))
        for ngram in windows(tokens, min(width, len(tokens)))
    ]
    result = {}
    for doc_id, text in docs:
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in benchmark_ngrams:
            for i, candidate in enumerate(windows(tokens, len(ngram))):
                if is_match(ngram, candidate):
                    matched_positions.update(range(i, i + len(ngram)))
                    matched_ids.add(item_id)
        result[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(matched_ids - {None}),
        )
    return result


def quality_measures(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(tokens) - len(repeated_passages([(0, text)], 8)[0][1])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
