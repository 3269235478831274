"""License detection using winnowing for candidate generation and banded alignment for verification.

The templates' winnowed fingerprints are broadcast as an inverted index, which is probed with every
shingle of a document. Each hit identifies a template and a diagonal (the offset where the template
would start). The template is then aligned only against the words near that diagonal.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts, Words
from tallyflow.llm.fingerprints import window_hashes, winnow
from tallyflow.llm.frames import BROADCAST_BYTES, valid_utf8_text, with_struct_fields
from tallyflow.llm.license_templates import TEMPLATES, Template
from tallyflow.llm.tasks import Columns, make_chunk_step, map_rows

# Each fingerprint spans `_FINGERPRINT_WORDS` words, and every `_GUARANTEE_WORDS` window has one.
# Templates under `_NOTICE_WORDS` keep all fingerprints, as one edit could break the few selected.
_FINGERPRINT_WORDS = 3
_GUARANTEE_WORDS = 6
_NOTICE_WORDS = 20
# Minimum fraction of a template's fingerprints that must match to produce a candidate.
_MIN_FINGERPRINT_SHARE = 0.15
# Alignment score for a matching word, and penalty for a substitution, deletion or insertion.
_MATCH, _PENALTY = 2, 1
_FIELDS = "licenses ARRAY<STRUCT<license: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"


class _Index(NamedTuple):
    """Each template's license, word hashes, keywords and fingerprint count, and sorted postings."""

    licenses: list[str]
    words: list[np.ndarray]
    key_words: list[np.ndarray]
    n_prints: np.ndarray
    prints: np.ndarray
    templates: np.ndarray
    positions: np.ndarray


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    band_words: int = 16,
) -> DataFrame:
    """Add a `licenses` column listing each document's license matches in order of appearance.

    Each entry has the `license`, its `coverage` (the fraction of template words matched in order),
    and the half-open character range from `start` to `end`. Matching ignores case, punctuation and
    line breaks, and the alignment may drift up to `band_words` words from the fingerprint hits.
    Overlaps are resolved by highest alignment score, then coverage, then the name that sorts last.

    Null and empty texts have no matches. Each row is scanned independently and in full, regardless
    of length or id. The output overwrites an existing column of the same name. Raises ValueError
    if a template has fewer than three words or the templates are too large to broadcast.
    """
    if 8 * sum(len(template.text) for template in templates) > BROADCAST_BYTES:
        raise ValueError(
            "the templates are too large to broadcast; scan for some at a time"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_index(templates))
    )
    scan_step = make_chunk_step(_scan, broadcast_index, min_coverage, band_words)
    return with_struct_fields(docs, map_rows(scan_step, _FIELDS, valid_utf8_text()))


def align_local(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> tuple[int, np.ndarray]:
    """Return the score and matched pairs of the best local alignment on diagonals `low` to `high`.

    Uses banded Smith-Waterman. Cell `(i, d)` compares `template[i]` with `text[i + low + d]`.
    Each returned pair is a template position and a text position.
    """
    n_rows, width = len(template), high - low + 1
    positions = np.arange(n_rows)[:, None] + np.arange(low, high + 1)
    is_match = (text.take(positions, mode="clip") == template[:, None]) & (
        positions >= 0
    )
    is_match &= positions < len(text)
    match_scores = np.where(is_match, _MATCH, -_PENALTY)
    # The last row and column are zero padding for cells before the first row and outside the band.
    scores = np.zeros((n_rows + 1, width + 1), np.int64)
    gap_costs = _PENALTY * np.arange(width)
    for row in range(n_rows):
        best = np.maximum(
            scores[row - 1, :-1] + match_scores[row], scores[row - 1, 1:] - _PENALTY
        )
        scores[row, :-1] = (
            np.maximum.accumulate(np.maximum(best, 0) + gap_costs) - gap_costs
        )

    pairs, (row, column) = [], divmod(int(scores.argmax()), width + 1)
    while (score := scores[row, column]) > 0:
        if score == scores[row - 1, column] + match_scores[row, column]:
            if is_match[row, column]:
                pairs.append((row, positions[row, column]))
            row -= 1
        elif score == scores[row - 1, column + 1] - _PENALTY:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), np.array(pairs[::-1], np.int64).reshape(-1, 2)


def _build_index(templates: Sequence[Template]) -> _Index:
    hashes = []
    keyword_positions = []
    postings = [np.zeros((0, 3), np.int64)]
    for template_id, template in enumerate(templates):
        words = Words.between_punctuation(Texts.of(pa.array([template.text])))
        if len(words.codes) < _FINGERPRINT_WORDS:
            raise ValueError(f"a template of {template.license} is too short to find")
        keyword_spans = (
            match.span()
            for match in re.finditer(rb"\{.*?\}", template.text.encode(), re.S)
        )
        bounds = [offset for span in keyword_spans for offset in span]
        keyword_positions.append(
            np.flatnonzero(np.searchsorted(bounds, words.starts, "right") % 2)
        )
        hashes.append(words.hashes())
        width = (
            _FINGERPRINT_WORDS if len(words.codes) < _NOTICE_WORDS else _GUARANTEE_WORDS
        )
        runs = winnow(hashes[-1], words.offsets, width, _FINGERPRINT_WORDS)
        postings.append(
            np.column_stack([runs.fingerprint, runs.text + template_id, runs.anchor])
        )
    table = np.concatenate(postings)
    licenses = [template.license for template in templates]
    n_fingerprints = np.bincount(table[:, 1])
    return _Index(
        licenses,
        hashes,
        keyword_positions,
        n_fingerprints,
        *table[table[:, 0].argsort()].T.copy(),
    )


def _scan(
    batch: pa.RecordBatch, shared: Broadcast, min_coverage: float, band: int
) -> Columns:
    index = _Index(*shared.value)
    texts = Texts.of(batch["text"])
    words = Words.between_punctuation(texts)
    tokens = words.hashes()
    licenses_by_row = [[] for _ in range(len(batch))]
    for row, candidates in groupby(
        _find_candidates(index, tokens, words.offsets, band), lambda c: c[0]
    ):
        doc_slice = slice(*words.offsets[row : row + 2])
        matches = (
            match
            for _, template_id, low, high in candidates
            for match in _find_matches(
                index, template_id, tokens[doc_slice], low, high, min_coverage
            )
        )
        start_byte, end_byte = texts.offsets[row : row + 2]
        # Every byte other than a UTF-8 continuation byte starts a character.
        char_starts = start_byte + np.flatnonzero(
            texts.data[start_byte:end_byte] >> 6 != 2
        )
        for match in _remove_overlaps(matches):
            byte_span = (
                words.starts[doc_slice][match.first],
                words.ends[doc_slice][match.last],
            )
            licenses_by_row[row].append(
                (
                    match.license,
                    match.coverage,
                    *np.searchsorted(char_starts, byte_span),
                )
            )
    return [licenses_by_row]


def _find_candidates(
    index: _Index, tokens: np.ndarray, offsets: np.ndarray, band: int
) -> list[list[int]]:
    """Return the row, template id and diagonal bounds of each cluster with enough index hits."""
    shingles = window_hashes(tokens, _FINGERPRINT_WORDS).view(np.int64)
    hit_positions = np.flatnonzero(pc.is_in(shingles, pa.array(index.prints)))
    starts, ends = (
        index.prints.searchsorted(shingles[hit_positions], side)
        for side in ("left", "right")
    )
    postings, hit_positions = arrays.concat_ranges(starts, ends - starts), np.repeat(
        hit_positions, ends - starts
    )
    rows = arrays.group_indices(offsets, hit_positions)
    diagonals = hit_positions - offsets[rows] - index.positions[postings]
    hits = np.array([rows, index.templates[postings], diagonals])
    rows, template_ids, diagonals = hits[:, np.lexsort(hits[::-1])]

    is_cluster_start = arrays.change_mask(rows, template_ids) | (
        np.diff(diagonals, prepend=0) > band
    )
    cluster_starts = np.flatnonzero(is_cluster_start)
    cluster_sizes = np.diff(cluster_starts, append=len(rows))
    lows = diagonals[cluster_starts] - band
    highs = diagonals[cluster_starts + cluster_sizes - 1] + band
    has_enough_hits = (
        cluster_sizes
        >= _MIN_FINGERPRINT_SHARE * index.n_prints[template_ids[cluster_starts]]
    )
    return np.column_stack(
        [rows[cluster_starts], template_ids[cluster_starts], lows, highs]
    )[has_enough_hits].tolist()


def _find_matches(
    index: _Index,
    template_id: int,
    tokens: np.ndarray,
    low: int,
    high: int,
    min_coverage: float,
) -> Iterator[_Match]:
    """Yield the alignments in a band that meet `min_coverage` and have intact keywords.

    Consecutive copies of a license widen the band, so it is searched in overlapping windows.
    """
    template_tokens = index.words[template_id]
    for start in range(low, high + 1, max(len(template_tokens) // 2, 1)):
        score, pairs = align_local(
            template_tokens, tokens, start, min(start + len(template_tokens) - 1, high)
        )
        coverage = len(pairs) / len(template_tokens)
        if (
            score
            and coverage >= min_coverage
            and _has_intact_keywords(index.key_words[template_id], pairs)
        ):
            yield _Match(
                score, coverage, index.licenses[template_id], pairs[0, 1], pairs[-1, 1]
            )


def _has_intact_keywords(keyword_positions: np.ndarray, pairs: np.ndarray) -> bool:
    """Return whether all keywords are aligned, with no insertions between adjacent keywords."""
    if not np.isin(keyword_positions, pairs[:, 0]).all():
        return False
    text_positions = pairs[pairs[:, 0].searchsorted(keyword_positions), 1]
    return (np.diff(text_positions)[np.diff(keyword_positions) == 1] == 1).all()


def _remove_overlaps(matches: Iterator[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, reverse=True):
        if covered_positions.isdisjoint(
            positions := range(match.first, match.last + 1)
        ):
            selected.append(match)
            covered_positions.update(positions)
    return sorted(selected, key=lambda match: match.first)
