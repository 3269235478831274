"""Candidate generation and partitioning for substring deduplication.

Streaming every text through every shard of a corpus would be quadratic. Instead, this module uses
the fact that identical windows have the same winnowed anchor. Each repeated anchor gets a partition
key, `home`, which identifies one block of one text containing it. Texts are split into passages
whose windows share a key, so a window can only recur in passages with the same key. Actual matches
are verified downstream.

A hot anchor, such as a boilerplate phrase, would skew its partition without bound. Its passages are
routed a second time with each whole window as its own anchor. Each resulting key receives only
spans of its one small block, so it has few distinct passages.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts, Words
from tallyflow.llm.fingerprints import winnow
from tallyflow.llm.frames import KEY, KEY_SCHEMA, materialize, materialize_and_clean_up
from tallyflow.llm.tasks import Columns, make_chunk_step, flat_map, keys_at

# Columns that locate a text: document key, external reference flag and starting word offset.
POSITION_COLUMNS = [*KEY, "is_reference", "start"]

_POSITION_SCHEMA = f"{KEY_SCHEMA}, is_reference BOOLEAN, start INT"
_ANCHOR_SCHEMA = f"{_POSITION_SCHEMA}, first INT, windows INT, hash BIGINT"
_PASSAGE_SCHEMA = f"{_POSITION_SCHEMA}, home BIGINT, n_words INT, text BINARY"
# Anchors with more occurrences than this are treated as hot keys.
_HOT_ANCHOR_THRESHOLD = 64
_NO_PARTITION = -1
# Block sizes, in windows, for the first and second routing passes.
_WIDE_BLOCK, _NARROW_BLOCK = 512, 64


def shared_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return candidate passages covering every window that may be duplicated.

    The output columns are `POSITION_COLUMNS`, `home`, `n_words` and `text`.
    """
    passages = _route_passages(
        texts, width, math.ceil(width / 2), _WIDE_BLOCK, _HOT_ANCHOR_THRESHOLD
    )
    is_hot = F.col("home") == _NO_PARTITION
    hot_passages = passages.filter(is_hot).select(*POSITION_COLUMNS, "text")
    rerouted = _route_passages(
        hot_passages, width, width, _NARROW_BLOCK, crowd=math.inf
    )
    return passages.filter(~is_hot).unionByName(rerouted)


def _route_passages(
    texts: DataFrame, width: int, anchor_width: int, block: int, crowd: float
) -> DataFrame:
    def split_into_passages() -> DataFrame:
        anchors = materialize(
            flat_map(
                texts,
                make_chunk_step(_compute_anchors, width, anchor_width),
                _ANCHOR_SCHEMA,
            )
        )
        block_id = F.shiftrightunsigned(
            F.xxhash64(*POSITION_COLUMNS, F.floor(F.col("first") / block)), 1
        )
        partition_key = (
            F.when(F.col("n") <= crowd, F.col("home"))
            .otherwise(_NO_PARTITION)
            .alias("home")
        )
        aggs = F.count("*").alias("n"), F.min(block_id).alias("home")
        partition_keys = materialize(
            anchors.groupBy("hash")
            .agg(*aggs)
            .filter("n > 1")
            .select("hash", partition_key)
        )
        runs = F.sort_array(F.collect_set(F.struct("first", "windows", "home"))).alias(
            "runs"
        )
        shared_runs = materialize(
            anchors.join(partition_keys, "hash").groupBy(*POSITION_COLUMNS).agg(runs)
        )
        return flat_map(
            texts.join(shared_runs, POSITION_COLUMNS),
            make_chunk_step(_build_passages, width, block),
            _PASSAGE_SCHEMA,
        )

    return materialize_and_clean_up(texts.sparkSession, split_into_passages)


def _compute_anchors(batch: pa.RecordBatch, width: int, anchor_width: int) -> Columns:
    words = Words.between_spaces(Texts.of(batch["text"]))
    runs = winnow(words.hashes(), words.offsets, width, anchor_width)
    positions = (batch[name].take(runs.text) for name in POSITION_COLUMNS)
    return *positions, runs.first, runs.windows, runs.fingerprint


def _build_passages(batch: pa.RecordBatch, width: int, block: int) -> Columns:
    """Merge adjacent runs that share a partition key into passages of up to about `block` windows."""
    row_indices, run_starts, n_windows, partition_keys = arrays.flatten_lists(
        batch["runs"]
    )
    window_offsets = arrays.sizes_to_offsets(n_windows)[:-1]
    is_group_start = arrays.change_mask(
        row_indices, partition_keys, run_starts - window_offsets
    )
    offsets_in_group = window_offsets - np.maximum.accumulate(
        window_offsets * is_group_start
    )
    first_runs = np.flatnonzero(
        is_group_start | arrays.change_mask(offsets_in_group // block)
    )
    n_words = np.add.reduceat(n_windows, first_runs) + width - 1
    row_indices = row_indices[first_runs]
    run_starts = run_starts[first_runs]

    texts = Texts.of(batch["text"])
    offsets, word_starts, word_ends = texts.stretches(~texts.is_space())
    word_indices = offsets[row_indices] + run_starts
    return (
        *keys_at(batch, row_indices),
        batch["is_reference"].take(row_indices),
        batch["start"].to_numpy()[row_indices] + run_starts,
        partition_keys[first_runs],
        n_words,
        texts.slices(word_starts[word_indices], word_ends[word_indices + n_words - 1]),
    )
