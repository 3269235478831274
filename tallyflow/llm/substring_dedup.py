"""Exact substring deduplication using suffix automata and matching statistics.

The reference (by default the corpus itself) is reduced to its distinct candidate passages and
partitioned into shards of bounded size. A suffix automaton is built for each shard. Each document
passage is matched against the only shard that can contain it, and maximal matches of at least
`min_words` words are removed.

The automata of the highest-traffic shards are broadcast, as many as are guaranteed to fit in
`broadcast_bytes`, so their passages are matched without a shuffle. Because the reference grows with
the corpus, the remaining shards are cogrouped with their passages. Both paths give the same result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts, Words
from tallyflow.llm.frames import (
    BROADCAST_BYTES,
    KEY,
    KEY_SCHEMA,
    broadcast_if_small,
    keyed_texts,
    materialize,
    materialize_and_clean_up,
    valid_utf8_text,
    join_findings,
)
from tallyflow.llm.shared_passages import POSITION_COLUMNS, shared_passages
from tallyflow.llm.suffix_automaton import BYTES_PER_WORD, SuffixAutomaton
from tallyflow.llm.tasks import (
    Columns,
    arrow_schema,
    make_chunk_step,
    flat_map,
    keys_at,
    map_rows,
    record_batch,
)

_MAX_BROADCAST_SHARDS = 1024
# Target input per task, as a multiple of the shard size. Hot shards are replicated to more tasks.
_TRAFFIC_PER_TASK = 20

_SPAN_SCHEMA = f"{KEY_SCHEMA}, start INT, end INT"
_AUTOMATON_SCHEMA = (
    "shard BIGINT, vocabulary ARRAY<BINARY>, edges ARRAY<BIGINT>, targets ARRAY<INT>, "
    "links ARRAY<INT>, lengths ARRAY<INT>, repeated_lengths ARRAY<INT>"
)
_FIELDS = "n_words BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_text STRING"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    reference: DataFrame | None = None,
    shard_words: int = 100_000,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove duplicate passages, adding `n_words`, `removed_spans` and `kept_text` columns.

    A word is removed if it is part of a sequence of `min_words` words that also starts at any other
    position in `docs`, including in the same document. All occurrences are removed. If `reference`
    is given, sequences are matched against those documents instead. Words are split on ASCII
    whitespace and compared exactly, and matches are computed on the original input. Spans are
    sorted, maximal, half-open ranges of word positions. Whitespace following a span is removed with
    it, and a text with no matches is unchanged.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Every row
    is returned regardless of its id. Rows with the same id and text are not treated as duplicates
    of each other. Output columns overwrite existing columns of the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")

    def to_passages(df: DataFrame, is_reference: bool) -> DataFrame:
        return keyed_texts(df).withColumns(
            dict(is_reference=F.lit(is_reference), start=F.lit(0))
        )

    def find_duplicate_spans() -> DataFrame:
        if reference is None:
            passages = ref_passages = shared_passages(
                to_passages(docs, False), min_words
            )
            is_repeated = F.min(F.xxhash64(*POSITION_COLUMNS)) != F.max(
                F.xxhash64(*POSITION_COLUMNS)
            )
        else:
            combined = shared_passages(
                to_passages(docs, False).union(to_passages(reference, True)), min_words
            )
            passages = combined.filter("NOT is_reference")
            ref_passages = combined.filter("is_reference")
            is_repeated = F.lit(True)
        distinct = ref_passages.groupBy("home", "n_words", "text").agg(
            is_repeated.alias("is_repeated")
        )
        matches = _match(
            passages, materialize(distinct), min_words, shard_words, broadcast_bytes
        )
        return matches.groupBy(*KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )

    def build_result(findings: Column) -> Column:
        return map_rows(
            make_chunk_step(_remove_spans),
            _FIELDS,
            valid_utf8_text(),
            spans=findings["spans"],
        )

    return join_findings(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_duplicate_spans),
        build_result,
    )


def _match(
    passages: DataFrame,
    ref_passages: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Find matches of at least `min_words` words between each passage and its reference shard."""
    n_shards = math.ceil(
        (ref_passages.agg(F.sum("n_words")).first()[0] or 1) / shard_words
    )
    passages, ref_passages = (
        df.withColumn("shard", F.col("home") % n_shards)
        for df in (passages, ref_passages)
    )
    size_bytes = F.sum(
        BYTES_PER_WORD * F.col("n_words") + F.octet_length("text")
    ).alias("bytes")
    traffic = passages.groupBy("shard").agg(F.sum("n_words").alias("traffic"))
    shard_stats = materialize(
        ref_passages.groupBy("shard").agg(size_bytes).join(traffic, "shard")
    )

    hot_shards = shard_stats.orderBy(F.desc("traffic"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(row.bytes for row in hot_shards)
    broadcast_shards = [
        row.shard
        for row, total in zip(hot_shards, cumulative_bytes)
        if total <= broadcast_bytes
    ]
    is_broadcast = F.col("shard").isin(broadcast_shards)
    n_tasks = F.ceil(F.col("traffic") / (_TRAFFIC_PER_TASK * shard_words)).alias(
        "n_tasks"
    )
    shuffle_shards = broadcast_if_small(
        shard_stats.filter(~is_broadcast).select("shard", n_tasks)
    )
    return _match_broadcast(
        passages.filter(is_broadcast), ref_passages.filter(is_broadcast), min_words
    ).union(
        _match_shuffled(
            passages.join(shuffle_shards, "shard"),
            ref_passages.join(shuffle_shards, "shard"),
            min_words,
        )
    )


def _match_broadcast(
    passages: DataFrame, ref_passages: DataFrame, min_words: int
) -> DataFrame:
    output_schema = arrow_schema(_AUTOMATON_SCHEMA)

    def build_automaton_row(shard: pa.Table) -> pa.Table:
        columns = (
            pa.ListArray.from_arrays([0, len(field)], field)
            for field in _build_automaton(shard)
        )
        return pa.table(
            record_batch([[shard["shard"][0].as_py()], *columns], output_schema)
        )

    automata = (
        ref_passages.groupBy("shard")
        .applyInArrow(build_automaton_row, _AUTOMATON_SCHEMA)
        .toArrow()
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)
    return flat_map(
        passages,
        partial(_match_broadcast_batches, broadcast_automata, min_words),
        _SPAN_SCHEMA,
    )


def _match_broadcast_batches(
    shared: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    automata = {
        shard.as_py(): SuffixAutomaton(
            vocabulary.values, *(field.values.to_numpy() for field in fields)
        )
        for shard, vocabulary, *fields in zip(*shared.value.columns)
    }
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for shard in np.unique(shards):
            yield _long_matches(
                automata[shard], batch.filter(shards == shard), min_words
            )


def _match_shuffled(
    passages: DataFrame, ref_passages: DataFrame, min_words: int
) -> DataFrame:
    output_schema = arrow_schema(_SPAN_SCHEMA)

    def match_group(passage_group: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        batches = passage_group.combine_chunks().to_batches()
        matches = (_long_matches(automaton, batch, min_words) for batch in batches)
        return pa.Table.from_batches(
            [record_batch(columns, output_schema) for columns in matches], output_schema
        )

    salt = F.pmod(F.xxhash64(*POSITION_COLUMNS), F.col("n_tasks"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))
    passage_groups = passages.withColumn("task", salt).groupBy("shard", "task")
    # Re-alias the columns with toDF: both sides share lineage, so references would be ambiguous.
    replicated = ref_passages.withColumn("task", all_salts)
    ref_groups = replicated.toDF(*replicated.columns).groupBy("shard", "task")
    return passage_groups.cogroup(ref_groups).applyInArrow(match_group, _SPAN_SCHEMA)


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    words = Words.between_spaces(Texts.of(shard["text"].combine_chunks()))
    return SuffixAutomaton.build(words, shard["is_repeated"].to_numpy())


def _long_matches(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, min_words: int
) -> Columns:
    words = Words.between_spaces(Texts.of(passages["text"]))
    match_lengths = automaton.matching_statistics(words)
    last_indices = np.flatnonzero(match_lengths >= min_words)
    rows = arrays.group_indices(words.offsets, last_indices)
    ends = passages["start"].to_numpy()[rows] + last_indices + 1 - words.offsets[rows]
    rows, starts, ends = arrays.merge_spans(
        rows, ends - match_lengths[last_indices], ends
    )
    return *keys_at(passages, rows), starts, ends


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    offsets, word_starts, _ = texts.stretches(~texts.is_space())
    rows, starts, ends = arrays.merge_spans(*arrays.flatten_lists(batch["spans"]))
    next_word_starts = np.append(word_starts, len(texts.data))[offsets[rows] + ends]
    byte_ends = np.minimum(next_word_starts, texts.offsets[rows + 1])
    deduplicated = texts.without(word_starts[offsets[rows] + starts], byte_ends)
    return (
        np.diff(offsets),
        arrays.span_lists(len(batch), rows, starts, ends),
        deduplicated.to_arrow(),
    )
