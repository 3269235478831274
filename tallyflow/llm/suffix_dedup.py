"""Byte-level substring deduplication with a distributed suffix array, keeping first occurrences.

Suffixes are range-partitioned by sampled splitters, and each bucket is sorted with multikey
quicksort. A suffix is a duplicate if its window (its first `min_bytes` bytes) equals that of its
predecessor, which may be in the previous bucket (Lee et al., "Deduplicating training data", 2022).

Shuffling one window per suffix would inflate the corpus by a factor of `min_bytes`, so the array is
sparse. It holds only suffixes that start at anchors selected by winnowing, ordered by their leading
bytes, and each carries the run of windows that selected its anchor. Identical windows select
identical anchors and therefore sort together. A run whose anchor is unique in the corpus cannot be
a duplicate and is filtered out before the shuffle.

Ties on the leading bytes are broken by the anchor's offset in the window, then the window's bytes,
then its position. Splitters use the full sort key, so a skewed anchor or window can be split across
buckets.
"""

import math
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts
from tallyflow.llm.fingerprints import Runs, winnow
from tallyflow.llm.frames import (
    KEY,
    KEY_SCHEMA,
    keyed_texts,
    lot,
    shuffle_partitions,
    materialize,
    materialize_and_clean_up,
    text_or_empty,
    join_findings,
)
from tallyflow.llm.multikey import equals_predecessor, suffix_ranks
from tallyflow.llm.tasks import (
    Columns,
    arrow_schema,
    rows_to_columns,
    make_chunk_step,
    flat_map,
    keys_at,
    map_rows,
    record_batch,
)

# Caps the splitter count and sample size. A corpus that needs more buckets is sorted in parts.
MAX_BUCKETS = 16_384
_SAMPLES_PER_BUCKET = 32
# Per-task cache size for map-side deduplication, which avoids shuffling identical runs repeatedly.
_MAX_CACHED_RUNS = 200_000

_SPAN_SCHEMA = f"{KEY_SCHEMA}, start INT, end INT"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, lead INT, text BINARY"
_FIELDS = "removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"


class _Run(NamedTuple):
    """Bytes covered by consecutive windows that share an anchor at byte offset `lead`."""

    id: int
    variant: int
    start: int
    end: int
    lead: int
    text: bytes


class _Widths(NamedTuple):
    """Window and anchor sizes in bytes."""

    window: int
    anchor: int

    def runs(self, texts: Texts) -> Runs:
        return winnow(texts.data, texts.offsets, self.window, self.anchor)

    def count(self, run: _Run) -> int:
        return len(run.text) - self.window + 1

    def leading(self, run: _Run) -> bytes:
        return run.text[run.lead : run.lead + self.anchor]

    def sort_key(self, run: _Run, index: int = 0) -> bytes:
        """Return a byte-comparable key giving the suffix array order of the window at `index`."""
        offset = struct.pack(">I", run.lead - index)
        position = struct.pack(
            ">QII", run.id + 2**63, run.variant + 2**31, run.start + index
        )
        return (
            self.leading(run)
            + offset
            + run.text[index : index + self.window]
            + position
        )

    def cut(self, run: _Run, first: int, last: int) -> _Run:
        """Slice the run to the windows from `first` to `last`, inclusive."""
        text = run.text[first : last + self.window]
        start = run.start + first
        return _Run(
            run.id, run.variant, start, start + len(text), run.lead - first, text
        )


def remove_earlier_strings(
    docs: DataFrame, min_bytes: int = 100, bucket_windows: int = 1_000_000
) -> DataFrame:
    """Remove previously seen substrings, adding `removed_spans` and `kept_bytes` columns.

    A byte is removed if it is part of a sequence of `min_bytes` UTF-8 bytes that also starts
    earlier, either under a smaller `doc_id` or at a lower offset in the same text (overlaps count).
    Matches never cross document boundaries and are computed on the original input. Spans are
    sorted, maximal, half-open byte ranges. They can split a multi-byte character, so `kept_bytes`
    is binary. Each task sorts about `bucket_windows` windows.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Every row
    is returned. Rows with the same id and text are not treated as duplicates of each other.
    Different texts with the same id are ordered by hash, and null ids sort last. Output columns
    overwrite existing columns of the same name.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    widths = _Widths(min_bytes, anchor=min(32, math.ceil(min_bytes / 3)))

    def find_duplicate_spans() -> DataFrame:
        runs = materialize(_find_candidate_runs(keyed_texts(docs), widths))
        local_duplicates = runs.filter(F.col("lead").isNull()).drop("lead", "text")
        global_duplicates = _sort_in_parts(
            runs.filter(F.col("lead").isNotNull()), widths, bucket_windows
        )
        spans = F.collect_list(F.struct("start", "end")).alias("spans")
        return (
            reduce(DataFrame.unionByName, global_duplicates, local_duplicates)
            .groupBy(*KEY)
            .agg(spans)
        )

    def build_result(findings: Column) -> Column:
        return map_rows(
            make_chunk_step(_remove_spans),
            _FIELDS,
            text_or_empty(),
            spans=findings["spans"],
        )

    return join_findings(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_duplicate_spans),
        build_result,
    )


def _find_candidate_runs(texts: DataFrame, widths: _Widths) -> DataFrame:
    """Return the runs whose anchor occurs more than once.

    Unique anchors are collected and excluded because an aggregation alone gives their positions.
    Locating the repeated ones would require a join on the anchor, which can be heavily skewed.
    """
    anchors = flat_map(
        texts,
        make_chunk_step(_compute_anchors, widths),
        f"{KEY_SCHEMA}, run INT, hash BIGINT",
    )
    unique_runs = (
        anchors.groupBy("hash")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in (*KEY, "run")),
        )
        .filter(F.col("n") == 1)
        .groupBy(*KEY)
        .agg(F.collect_list("run").alias("unique"))
    )
    sorted_texts = texts.join(unique_runs, KEY, "left").sortWithinPartitions(*KEY)
    return flat_map(sorted_texts, partial(_extract_runs, widths), _RUN_SCHEMA)


def _compute_anchors(batch: pa.RecordBatch, widths: _Widths) -> Columns:
    runs = widths.runs(Texts.of(batch["text"]))
    run_indices = np.arange(len(runs.text)) - np.searchsorted(runs.text, runs.text)
    return *keys_at(batch, runs.text), run_indices, runs.fingerprint


def _extract_runs(
    widths: _Widths, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield candidate runs from key-sorted documents, or spans for duplicates of cached runs."""
    first_positions: dict[bytes, tuple] = {}
    for batch in batches:
        runs = widths.runs(Texts.of(batch["text"]))
        rows, run_indices = arrays.flatten_lists(batch["unique"])
        is_candidate = np.ones(len(runs.text), bool)
        is_candidate[np.searchsorted(runs.text, rows) + run_indices] = False
        ends = runs.first + runs.windows + widths.window - 1
        candidates = np.column_stack(
            [runs.text, runs.first, ends, runs.anchor - runs.first]
        )[is_candidate]

        keys = list(zip(*(batch[name].to_pylist() for name in KEY)))
        texts = batch["text"].cast(pa.binary()).to_pylist()
        new_runs = []
        is_duplicate = np.zeros(len(candidates), bool)
        for index, (row, start, end, anchor_offset) in enumerate(
            map(np.ndarray.tolist, candidates)
        ):
            position = (*keys[row], start)
            text = texts[row][start:end]
            first_position = first_positions.setdefault(text, position)
            if first_position is position:
                new_runs.append((*position, end, anchor_offset, text))
            elif first_position != position:
                is_duplicate[index] = True
        yield rows_to_columns(new_runs, len(_Run._fields))

        rows, starts, ends = arrays.merge_spans(*candidates[is_duplicate, :3].T)
        yield *keys_at(batch, rows), starts, ends, pa.nulls(len(rows)), pa.nulls(
            len(rows)
        )
        if len(first_positions) > _MAX_CACHED_RUNS:
            first_positions.clear()


def _sort_in_parts(
    runs: DataFrame, widths: _Widths, bucket_windows: int
) -> list[DataFrame]:
    """Return duplicate spans per part. Parts are split by anchor and have their own splitters."""
    total = _count_windows(runs, widths)
    n_parts = math.ceil(total / (bucket_windows * MAX_BUCKETS))
    if n_parts <= 1:
        return [_sample_sort(runs, total, widths, bucket_windows)]
    anchor = F.col("text").substr(F.col("lead") + 1, F.lit(widths.anchor))
    partitioned = materialize(
        runs.withColumn("part", F.floor(lot(anchor) * n_parts)), "part"
    )
    parts = (
        partitioned.filter(F.col("part") == part_id).drop("part")
        for part_id in range(n_parts)
    )
    return [
        materialize(_sample_sort(p, _count_windows(p, widths), widths, bucket_windows))
        for p in parts
    ]


def _windows_per_run(widths: _Widths) -> Column:
    return F.col("end") - F.col("start") - widths.window + 1


def _count_windows(runs: DataFrame, widths: _Widths) -> int:
    return runs.agg(F.sum(_windows_per_run(widths))).first()[0] or 0


def _sample_sort(
    runs: DataFrame, total: int, widths: _Widths, bucket_windows: int
) -> DataFrame:
    spark = runs.sparkSession
    n_buckets = min(
        max(math.ceil(total / bucket_windows), shuffle_partitions(spark)), MAX_BUCKETS
    )
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(runs, total, widths, n_buckets)
    )
    bucketed = flat_map(
        runs, partial(_assign_buckets, widths, splitters), f"{_RUN_SCHEMA}, bucket INT"
    )
    sort_bucket = partial(_sort_bucket, widths, splitters, arrow_schema(_SPAN_SCHEMA))
    return bucketed.repartitionById(n_buckets, "bucket").mapInArrow(
        sort_bucket, _SPAN_SCHEMA
    )


def _sample_splitters(
    runs: DataFrame, total: int, widths: _Widths, n_buckets: int
) -> list[tuple]:
    """Return sampled windows in ascending order, each the inclusive upper bound of its bucket."""
    sample_size = n_buckets * _SAMPLES_PER_BUCKET
    window_index = F.floor(
        lot(*KEY, "start")
        * F.greatest(F.lit(total / sample_size), _windows_per_run(widths))
    )
    rows = (
        runs.select("*", window_index)
        .filter(window_index < _windows_per_run(widths))
        .take(2 * sample_size)
    )
    windows = {
        widths.cut(_Run(*run, bytes(text)), index, index) for *run, text, index in rows
    }
    sample = sorted(windows, key=widths.sort_key)
    splitter_indices = {
        len(sample) * bucket // n_buckets for bucket in range(1, n_buckets)
    }
    return [
        tuple(window)
        for index, window in enumerate(sample)
        if index in splitter_indices
    ]


def _assign_buckets(
    widths: _Widths, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign runs to buckets. Runs that share a splitter's anchor are split at bucket bounds."""
    bounds = [_Run(*splitter) for splitter in splitters.value]
    splitter_anchors = list(map(widths.leading, bounds))
    splitter_keys = list(map(widths.sort_key, bounds))
    for batch in batches:
        bucketed = []
        for run in map(_Run, *(column.to_pylist() for column in batch.columns)):
            anchor = widths.leading(run)
            low, high = bisect_left(splitter_anchors, anchor), bisect_right(
                splitter_anchors, anchor
            )
            if low == high:
                bucketed.append((*run, low))
                continue
            for bucket, indices in groupby(
                range(widths.count(run)),
                lambda index: bisect_left(
                    splitter_keys, widths.sort_key(run, index), low, high
                ),
            ):
                indices = list(indices)
                bucketed.append((*widths.cut(run, indices[0], indices[-1]), bucket))
        yield rows_to_columns(bucketed, len(_Run._fields) + 1)


def _sort_bucket(
    widths: _Widths,
    splitters: Broadcast,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield the spans of windows that equal their predecessor."""
    batches = list(batches)
    if not batches:
        return
    # Include the previous bucket's splitter, as it is the predecessor of the first suffix here.
    if bucket := batches[0]["bucket"][0].as_py():
        boundary = [[value] for value in (*splitters.value[bucket - 1], bucket)]
        batches.append(record_batch(boundary, batches[0].schema))
    position_cols = [*KEY, "start"]
    runs = pa.concat_batches(batches).sort_by(
        [(name, "ascending") for name in position_cols]
    )
    runs = runs.filter(
        arrays.change_mask(*(runs[name].to_numpy() for name in position_cols))
    )
    rows, starts, ends = _find_repeated_spans(
        Texts.of(runs["text"]), runs["lead"].to_numpy(), widths
    )
    run_starts = runs["start"].to_numpy()[rows]
    yield record_batch(
        [*keys_at(runs, rows), run_starts + starts, run_starts + ends], fields
    )


def _find_repeated_spans(
    runs: Texts, anchor_offsets: np.ndarray, widths: _Widths
) -> tuple[np.ndarray, ...]:
    """Find spans that also occur in an earlier run, comparing whole runs and then windows."""
    data = runs.data
    starts = runs.offsets[:-1]
    sizes = np.diff(runs.offsets)
    anchor_keys = (
        suffix_ranks(data, starts + anchor_offsets, widths.anchor, np.zeros_like(sizes))
        << 32
    )
    is_dup_run = equals_predecessor(
        suffix_ranks(data, starts, sizes, anchor_keys + sizes)
    )

    counts = np.where(is_dup_run, 0, sizes - widths.window + 1)
    rows = np.repeat(np.arange(len(sizes)), counts)
    indices = arrays.concat_ranges(0 * counts, counts)
    group_keys = anchor_keys[rows] + anchor_offsets[rows] - indices
    is_dup_window = equals_predecessor(
        suffix_ranks(data, starts[rows] + indices, widths.window, group_keys)
    )
    return arrays.merge_spans(
        np.concatenate([np.flatnonzero(is_dup_run), rows[is_dup_window]]),
        np.concatenate([0 * sizes[is_dup_run], indices[is_dup_window]]),
        np.concatenate([sizes[is_dup_run], indices[is_dup_window] + widths.window]),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    rows, starts, ends = arrays.merge_spans(*arrays.flatten_lists(batch["spans"]))
    deduplicated = texts.without(
        texts.offsets[rows] + starts, texts.offsets[rows] + ends
    )
    return arrays.span_lists(len(batch), rows, starts, ends), deduplicated.to_arrow()
