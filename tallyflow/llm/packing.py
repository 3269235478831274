"""Best-fit packing of tokenized documents into training sequences, using a length histogram.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces of equal length are interchangeable, so best-fit decreasing needs only
their counts, and its runtime is independent of corpus size. Each piece is then assigned a slot in
the plan by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts
from tallyflow.llm.encoding import Encoder
from tallyflow.llm.frames import broadcast_if_small, materialize, valid_utf8_text
from tallyflow.llm.tasks import (
    Columns,
    arrow_schema,
    rows_to_columns,
    flat_map,
    record_batch,
)

SEQUENCE_TOKENS = 2048

# Pieces of the same length are salted into this many buckets, which are ranked independently.
_LANES = 1024
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


class SlotRange(NamedTuple):
    """Slots for `count` pieces of the same length, starting at `first_rank`.

    Consecutive sequences, starting at `first_sequence`, receive `each` pieces per sequence.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and split documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to each document's token ids. A document longer than `capacity` is split
    into full pieces and a remainder. `start` is the piece's token offset in the document, and `ids`
    holds its tokens as little-endian uint32 values. `tokenizer_file` is in the JSON format of
    `tokenizers` and need not exist on the executors.

    A null or empty text yields only `end_id`. Every row is processed, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    return flat_map(
        texts, partial(_tokenize_and_split, shared, capacity, end_id), _PIECE_SCHEMA
    )


def assign_slots(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled without gaps. Every row gets a unique slot, and ties
    in length are broken by a row hash so that the result does not depend on partitioning. Raises
    if a length is null or out of range. Output columns overwrite existing columns of the same
    name.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed = pieces.select(
        "length", F.xxhash64("*").alias("ticket"), F.struct("*").alias("row")
    )
    salted = materialize(hashed).withColumn("lane", F.pmod("ticket", F.lit(_LANES)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    buckets = materialize(
        salted.groupBy("length", "lane").count().withColumn("earlier", rank_offset)
    )

    histogram = dict(buckets.groupBy("length").sum("count").take(capacity + 1))
    plan_schema = arrow_schema(
        ", ".join(f"{name} BIGINT" for name in SlotRange._fields)
    )
    plan_columns = rows_to_columns(plan_best_fit(histogram, capacity), len(plan_schema))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(record_batch(plan_columns, plan_schema))
    )

    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("ticket")) - 1
    )
    with_offsets = salted.join(buckets.drop("count"), ["length", "lane"])
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        with_offsets.withColumn("rank", F.col("earlier") + rank_in_bucket)
        .join(broadcast_if_small(plan), "length")
        .filter(slot_index.between(0, F.col("count") - 1))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div each").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_index % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each sequence's pieces and list their `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute best-fit decreasing slot assignments from a histogram of piece lengths.

    The best-fit sequence for a piece stays the best fit for that length until it runs out of
    capacity. So whole ranges of sequences are filled at once, and a length splits at most one range.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = []
    sorted_ranges = [_SequenceRange(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            best = sorted_ranges.pop(bisect_left(sorted_ranges, (length,)))
            per_sequence = min(best.room // length, n_pieces - rank)
            n_used = min(best.count, (n_pieces - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_sequence,
                    best.first,
                    per_sequence,
                    capacity - best.room,
                )
            )
            rank += n_used * per_sequence
            insort(
                sorted_ranges,
                _SequenceRange(best.room - per_sequence * length, best.first, n_used),
            )
            if n_used < best.count:
                insort(
                    sorted_ranges,
                    _SequenceRange(best.room, best.first + n_used, best.count - n_used),
                )
    return plan


def _tokenize_and_split(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    for batch in batches:
        encoded = shared.value["encoder"].encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = arrays.concat_ranges(0 * n_pieces, n_pieces)
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        packed_ids = Texts(
            ids.view(np.uint8), arrays.sizes_to_offsets(lengths * ids.itemsize)
        ).to_arrow()
        yield batch["doc_id"].take(
            row_indices
        ), piece_indices, piece_indices * capacity, lengths, packed_ids
