"""Ordered per-key folds for step functions that do not support partial aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordered import KeyOrder
from tallyflow.sources.outputs import Log
from tallyflow.sources.scratch import materialize, create_scratch_folder

ROWS_PER_CHUNK = 125_000
# Maximum number of chunks per key that a task holds in memory at once.
CHUNKS_PER_PASS = 10


@dataclass(frozen=True)
class Fold:
    """An initial state struct and a step function that maps (state, row) to the next state.

    `step` receives the row as a struct of the `inputs` and must return the same type as `start`.
    """

    inputs: tuple[str, ...]
    start: Column
    step: Callable[[Column, Column], Column]


def fold_by_key(
    df: DataFrame,
    key: str,
    fold: Fold,
    initial_states: DataFrame | None = None,
    leg_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Fold each key's rows in ascending `seq` order and return the fields of its final state.

    Keys found in `initial_states`, a previous result, resume from there. Null keys are skipped.
    `df` is read more than once and should be materialized or cached.

    A hot key's rows are split into chunks of `leg_rows`, which are sorted and packed in parallel.
    Only the step function runs serially, as an arbitrary one must. Each pass folds
    `CHUNKS_PER_PASS` chunks, which bounds task memory, and checkpoints its state to a table.
    """
    df = df.filter(F.col(key).isNotNull()).select(key, "seq", *fold.inputs)
    state_schema = df.select(key, fold.start.alias("_state")).schema.toNullable()
    if initial_states is not None:
        fields = state_schema["_state"].dataType.names
        initial_states = initial_states.select(key, F.struct(*fields).alias("_state"))

    sorted_rows = F.sort_array(F.collect_list(F.struct("seq", *fold.inputs)))
    max_rows_per_key = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if max_rows_per_key <= leg_rows:
        single_chunk_df = df.groupBy(key).agg(F.array(sorted_rows).alias("_legs"))
        return _fold_chunks(single_chunk_df, key, fold, initial_states).select(
            key, "_state.*"
        )

    numbered = KeyOrder(df, key, "seq").running(sums={"_place": F.lit(1)})
    chunk_index = F.floor((F.col("_place") - 1) / leg_rows).alias("_leg")
    chunks = numbered.groupBy(key, chunk_index).agg(sorted_rows.alias("_rows"))
    packed = materialize(
        chunks.withColumn("lap", F.floor(F.col("_leg") / CHUNKS_PER_PASS)), ["lap"]
    )

    sorted_chunks = F.sort_array(F.collect_list(F.struct("_leg", "_rows")))[
        "_rows"
    ].alias("_legs")
    state_log = Log(
        df.sparkSession, create_scratch_folder(df.sparkSession, "fold"), state_schema
    )
    for pass_index in range((max_rows_per_key - 1) // (leg_rows * CHUNKS_PER_PASS) + 1):
        pass_chunks = (
            packed.filter(F.col("lap") == pass_index).groupBy(key).agg(sorted_chunks)
        )
        state_log.append(
            _fold_chunks(pass_chunks, key, fold, initial_states), pass_index
        )
        initial_states = state_log.read_version(pass_index)
    return state_log.read_latest(key).select(key, "_state.*")


def _fold_chunks(
    df: DataFrame, key: str, fold: Fold, initial_states: DataFrame | None
) -> DataFrame:
    """Return each key's `_state` after folding `_legs`, its ordered chunks of rows."""
    start = fold.start
    if initial_states is not None:
        df = df.join(initial_states, key, "left")
        start = F.coalesce("_state", start)
    final_state = F.aggregate(
        "_legs", start, lambda acc, chunk: F.aggregate(chunk, acc, fold.step)
    )
    return df.select(key, final_state.alias("_state"))
