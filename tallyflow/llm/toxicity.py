"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

The lexicon contains words that appear almost exclusively in documents labelled toxic. Words are
matched against a trie of the lexicon using Levenshtein automata. Each match is weighted by term
confidence, edit distance and context (abusive or quoted). Logistic regression converts the weighted
sum into a probability.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm import arrays
from tallyflow.llm.abuse_context import MENTION_THRESHOLD, deobfuscate, words_in_context
from tallyflow.llm.fingerprints import window_hashes
from tallyflow.llm.frames import (
    broadcast_if_small,
    fits_broadcast,
    lot,
    materialize,
    valid_utf8_text,
    with_struct_fields,
)
from tallyflow.llm.fuzzy import MAX_TERM_LETTERS, LexiconTrie
from tallyflow.llm.tasks import Columns, flat_map, map_rows
from tallyflow.sources.scratch import scratch_scope

# Minimum fraction of the documents containing a term that must be toxic.
_MIN_PRECISION = 0.8
# Number of distinct toxic contexts at which the association is no longer attributed to chance.
_CONFIDENT_SUPPORT = 12
# Words that share a prefix of this length are treated as having the same stem.
_STEM_LETTERS = 5
# Multiplier applied to a term's weight for each edit.
_EDIT_DISCOUNT = 0.8
# One in this many labelled documents is held out for calibration.
_CALIBRATION_EVERY = 4
# Prior for the logistic coefficients: intercept, total abuse and abuse density.
_PRIOR = (-3.0, 3.0, 3.0)
_FIELDS = (
    "score DOUBLE, abuse DOUBLE, n_words BIGINT, n_terms BIGINT, n_mentions BIGINT"
)
_WORD_USAGE_SCHEMA = (
    "word STRING, context BIGINT, is_aside BOOLEAN, toxic BIGINT, clean BIGINT"
)


class ToxicityModel(NamedTuple):
    """Per-term (exact, fuzzy) weights, an allowlist of benign words, and logistic coefficients."""

    terms: dict[str, tuple[float, float]]
    ordinary: frozenset[str] = frozenset()
    curve: tuple[float, ...] = _PRIOR

    @classmethod
    def of_terms(
        cls, terms: Sequence[str], ordinary: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a curated lexicon of single words, for use without labels."""
        normalized = deobfuscate([word.lower() for word in (*terms, *ordinary)])
        return cls(
            dict.fromkeys(normalized[: len(terms)], (1.0, 1.0)),
            frozenset(normalized[len(terms) :]),
        )


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, calibration_rows: int = 100_000
) -> ToxicityModel:
    """Train a model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 0 or 1.

    Word counts use all labelled documents. The model contains every qualifying term and an
    allowlist of benign words that fuzzy-match one. The calibration curve is fitted on at most
    `calibration_rows` holdout documents, scored by a lexicon built without them. Null labels are
    ignored, and a document with multiple labels is toxic if any is positive. The lexicon is empty
    if there are no toxic examples. Raises ValueError if the terms and allowlist together are too
    large to broadcast.
    """
    with scratch_scope(docs.sparkSession):
        doc_labels = labels.groupBy("doc_id").agg(
            (F.max("toxic").cast("int") > 0).alias("is_toxic")
        )
        valid_labels = broadcast_if_small(materialize(doc_labels.dropna()))
        labelled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
            valid_labels, "doc_id"
        )
        labelled = labelled.withColumn(
            "is_aside", lot("doc_id") < 1 / _CALIBRATION_EVERY
        )
        counts = materialize(_word_counts(labelled))

        train_model = _build_lexicon(counts.select("word", "trial.*"))
        scored_holdout = score_toxicity(labelled.filter("is_aside"), train_model)
        sample = scored_holdout.select(
            "abuse", "n_words", "is_toxic", lot("doc_id").alias("lot")
        )
        rows = sample.orderBy("lot").drop("lot").take(calibration_rows)
        abuse, n_words, is_toxic = np.array(rows, float).reshape(-1, 3).T
        final_model = _build_lexicon(counts.select("word", "final.*"))
    return final_model._replace(
        curve=_fit_logistic_regression(_features(abuse, n_words), is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` between 0 and 1, where 0.5 or higher means toxic.

    Also adds `n_words` (word count), `n_terms` (lexicon matches), `n_mentions` (matches in quoted
    or reported speech) and `abuse` (weighted sum of matches). Only the text column is read. Null
    and empty texts score the same as any text with no matches. Rows are scored independently,
    regardless of length or id. Output columns overwrite existing columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_struct_fields(
        docs,
        map_rows(partial(_score_batches, broadcast_model), _FIELDS, valid_utf8_text()),
    )


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model = ToxicityModel(*shared.value)
    trie = LexiconTrie(list(model.terms))
    term_weights = list(model.terms.values())
    for batch in batches:
        words, context_weights = words_in_context(batch["text"])
        vocabulary = words.spellings()
        term_ids, edits = trie.nearest(vocabulary)
        weights = np.zeros(len(vocabulary))
        for i in np.flatnonzero(term_ids >= 0):
            if vocabulary[i] not in model.ordinary:
                exact_weight, fuzzy_weight = term_weights[term_ids[i]]
                weights[i] = (
                    fuzzy_weight * _EDIT_DISCOUNT ** edits[i]
                    if edits[i]
                    else exact_weight
                )

        hits = np.flatnonzero((weights > 0)[words.codes])
        sum_per_doc = partial(
            np.bincount, arrays.group_indices(words.offsets, hits), minlength=len(batch)
        )
        abuse = sum_per_doc(weights[words.codes[hits]] * context_weights[hits])
        n_words = np.diff(words.offsets)
        score = _logistic(_features(abuse, n_words) @ model.curve)
        yield score, abuse, n_words, sum_per_doc(), sum_per_doc(
            context_weights[hits] < MENTION_THRESHOLD
        )


def _features(abuse: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    abuse_density = 100 * abuse / (n_words + 100)
    return np.column_stack(
        [np.ones(len(abuse)), np.log1p(abuse), np.log1p(abuse_density)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps and L2 regularization towards `_PRIOR`."""
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (predicted - is_toxic) + coefficients - _PRIOR
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())


def _word_counts(labelled: DataFrame) -> DataFrame:
    """Aggregate per-word counts over all documents (`final`) and the training split (`trial`).

    `toxic` and `clean` are document frequencies. `support` counts distinct trigram contexts in
    toxic documents, so duplicates of one toxic text do not turn all its rare words into terms.
    """
    folds = {"final": F.lit(1), "trial": (~F.col("is_aside")).cast("int")}
    sums = (
        F.sum(F.col(label) * indicator).alias(f"{fold}_{label}")
        for fold, indicator in folds.items()
        for label in ("toxic", "clean")
    )

    def aggregate_fold(fold: str) -> Column:
        support = F.count_if(F.col(f"{fold}_used")).alias("support")
        doc_counts = (
            F.sum(f"{fold}_{label}").alias(label) for label in ("toxic", "clean")
        )
        return F.struct(*doc_counts, support).alias(fold)

    has_context = F.col("context").isNotNull()
    usage_flags = (
        F.bool_or(has_context & (indicator > 0)).alias(f"{fold}_used")
        for fold, indicator in folds.items()
    )
    word_usage = (
        flat_map(labelled, _count_word_usage, _WORD_USAGE_SCHEMA)
        .groupBy("word", "context")
        .agg(*sums, *usage_flags)
    )
    return word_usage.groupBy("word").agg(*map(aggregate_fold, folds))


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's per-chunk document frequencies and its trigram hashes in toxic texts."""
    for batch in batches:
        words, context_weights = words_in_context(batch["text"])
        positions = np.flatnonzero(context_weights >= MENTION_THRESHOLD)
        rows = arrays.group_indices(words.offsets, positions)
        codes = words.codes[positions]
        is_toxic, is_holdout = (
            batch[name].to_numpy(False) for name in ("is_toxic", "is_aside")
        )

        pairs = np.sort(rows << 32 | codes)
        pair_rows, pair_codes = np.divmod(pairs[arrays.change_mask(pairs)], 1 << 32)
        bins = 4 * pair_codes + 2 * is_holdout[pair_rows] + is_toxic[pair_rows]
        clean, toxic = (
            np.bincount(bins, minlength=4 * len(words.vocabulary)).reshape(-1, 2).T
        )
        nonzero = np.flatnonzero(clean + toxic)
        tokens = words.vocabulary.take(nonzero // 2)
        yield tokens, pa.nulls(len(nonzero)), nonzero % 2 == 1, toxic[nonzero], clean[
            nonzero
        ]

        toxic_mask = is_toxic[rows]
        # Pad each text with a zero on both sides so trigrams do not cross document boundaries.
        padded_hashes = np.insert(words.hashes(), words.offsets, 0)
        trigram_hashes = window_hashes(padded_hashes, 3)[
            (positions + rows)[toxic_mask]
        ].view(np.int64)
        tokens = words.vocabulary.take(codes[toxic_mask])
        zeros = 0 * trigram_hashes
        yield tokens, trigram_hashes, is_holdout[rows[toxic_mask]], zeros, zeros


def _build_lexicon(counts: DataFrame) -> ToxicityModel:
    is_precise = F.col("toxic") >= _MIN_PRECISION * (F.col("toxic") + F.col("clean"))
    is_candidate = is_precise & (F.col("toxic") > 1)
    counts = counts.filter(F.length("word") <= MAX_TERM_LETTERS)
    confidence = _confidence_by_support(counts, is_candidate)
    is_stem_match = F.col("has_toxic_stem") & is_precise & (F.col("toxic") > 0)
    support_level = F.when(is_stem_match, _CONFIDENT_SUPPORT).otherwise(
        F.least("support", F.lit(_CONFIDENT_SUPPORT))
    )
    accepted_levels = [n for n, score in confidence.items() if score >= 0.5]
    accepted = _with_stems(counts, is_precise).filter(
        (is_candidate | is_stem_match) & support_level.isin(accepted_levels)
    )
    accepted = materialize(
        accepted.select("word", "support", support_level.alias("level"))
    )
    _require_broadcastable(accepted)
    ranked_terms = (
        accepted.orderBy(F.desc("support"), "word").select("word", "level").collect()
    )
    terms = [word for word, _ in ranked_terms]

    broadcast_terms = counts.sparkSession.sparkContext.broadcast(terms)
    match = map_rows(
        partial(_find_nearest_terms, broadcast_terms),
        "term INT, edits INT",
        F.col("word"),
    )
    matched = with_struct_fields(counts, match)
    fuzzy_matches = materialize(
        matched.filter("term >= 0 AND edits > 0 AND toxic + clean > 0")
    )
    allowlist = fuzzy_matches.filter(~is_precise).select("word")
    _require_broadcastable(accepted.select("word").union(allowlist))
    # Estimate the chance that an unseen fuzzy match is a misspelling from the observed stem rate.
    misspelling_counts = Counter()
    match_counts = Counter()
    term_stats = fuzzy_matches.groupBy("term").agg(F.count_if(is_precise), F.count("*"))
    for term_id, n_misspellings, n_matches in term_stats.take(len(terms)):
        misspelling_counts[terms[term_id][:_STEM_LETTERS]] += n_misspellings
        match_counts[terms[term_id][:_STEM_LETTERS]] += n_matches
    weights = {}
    for word, n in ranked_terms:
        stem = word[:_STEM_LETTERS]
        weights[word] = confidence[n], confidence[n] * (
            misspelling_counts[stem] + 1
        ) / (match_counts[stem] + 1)
    return ToxicityModel(weights, frozenset(allowlist.toArrow()["word"].to_pylist()))


def _require_broadcastable(words: DataFrame) -> None:
    if not fits_broadcast(words):
        raise ValueError("the terms and their look-alikes are too large to broadcast")


def _find_nearest_terms(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    trie = LexiconTrie(shared.value)
    for batch in batches:
        yield trie.nearest(batch["text"].to_pylist())


def _with_stems(counts: DataFrame, is_precise: Column) -> DataFrame:
    """Add `has_toxic_stem`, aggregating counts by stem so rare variants of a term can qualify."""
    stemmed = counts.withColumn("stem", F.substring("word", 1, _STEM_LETTERS))
    totals = (F.sum(name).alias(name) for name in ("toxic", "clean", "support"))
    is_confident = is_precise & (F.least("toxic", "support") >= _CONFIDENT_SUPPORT)
    toxic_stems = stemmed.groupBy("stem").agg(*totals).filter(is_confident)
    return stemmed.join(
        toxic_stems.select("stem", F.lit(True).alias("has_toxic_stem")), "stem", "left"
    )


def _confidence_by_support(counts: DataFrame, is_candidate: Column) -> dict[int, float]:
    """Estimate the fraction of candidates not explained by chance at each support level.

    For each word whose `n` occurrences are all in clean documents, `odds ** n` words are expected
    to occur only in toxic documents by chance. A margin of two standard deviations is added to this
    expected false positive count.
    """
    occurrences = F.when(is_candidate, F.col("support")).otherwise(F.col("clean"))
    levels = (
        counts.groupBy(F.least(occurrences, F.lit(_CONFIDENT_SUPPORT)).alias("n"))
        .agg(
            F.count_if(is_candidate).alias("candidates"),
            F.count_if(F.col("toxic") == 0).alias("all_clean"),
            *(F.sum(label).alias(label) for label in ("toxic", "clean")),
        )
        .take(_CONFIDENT_SUPPORT + 1)
    )
    odds = sum(level.toxic for level in levels) / max(
        sum(level.clean for level in levels), 1
    )
    confidence = {}
    for level in (level for level in levels if level.candidates):
        expected = level.all_clean * odds**level.n
        confidence[level.n] = 1 - (expected + 2 * expected**0.5) / level.candidates
    return confidence | {_CONFIDENT_SUPPORT: 1.0}
