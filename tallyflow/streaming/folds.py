"""Ordered, per-key folds over arbitrary streams."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.fold import Fold, fold_by_key
from tallyflow.sources.outputs import Log
from tallyflow.streaming.application import Application, Batch, Locations, foreach_batch


def fold_log(
    spark: SparkSession, at: Locations, stream_df: DataFrame, key: str, fold: Fold
) -> Log:
    """Return the output log of `build_keyed_fold_app`, with the key and the fold's state fields."""
    state_df = stream_df.select(key, fold.start.alias("state")).select(key, "state.*")
    return at.log(spark, state_df.schema.toNullable())


def build_keyed_fold_app(
    spark: SparkSession,
    at: Locations,
    stream_df: DataFrame,
    key: str,
    fold: Fold,
    has_copies: bool = False,
    keys: DataFrame | None = None,
) -> Application:
    """Build an application that folds `stream_df` by `key` and appends each batch's state updates.

    Rows must contain `seq`, the key and the fold's input columns. They are applied batch by batch,
    and in `seq` order within a batch. Rows with a null key are skipped. If `has_copies` is set,
    rows are deduplicated by `seq` across all batches.

    `stream_df` is evaluated a second time for state lookups unless a cheaper `keys` stream is
    given. That stream must come from the same source and include every key in `stream_df`.
    """
    log = fold_log(spark, at, stream_df, key, fold)
    fold_state = at.state(spark, "states", log.schema, key)
    dedup_state = at.deliveries(spark)

    def process_batch(batch: Batch) -> None:
        if has_copies:
            batch = batch.without_copies(dedup_state)
        log.append(
            fold_by_key(batch.rows, key, fold, batch.opening(fold_state)), batch.number
        )
        batch.update(fold_state, log.read_version(batch.number))

    input_df = stream_df.select(key, "seq", *fold.inputs)
    stage = foreach_batch(
        input_df,
        process_batch,
        {fold_state: (stream_df if keys is None else keys).select(key)},
    )
    return Application(spark, "fold", at, {"states": stage})
