"""Applications that consume a stream of `user,color` lines.

Each has two separately checkpointed stages. The first validates lines and appends the choices,
keyed by user, to `<output>/choices`. The second reads that log in full as its only input. Other
consumers may read it too; `compact_choices` lets new ones skip superseded choices.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import counts, preferences
from tallyflow.domain.preferences import DEFAULT_FORMAT, LineFormat
from tallyflow.operators.aggregates import update_totals
from tallyflow.operators.screening import fail_on, prune_raw_columns
from tallyflow.operators.upserts import last_records, retractions, running_group_sizes
from tallyflow.sources.files import Folder
from tallyflow.sources.outputs import Log, Table
from tallyflow.sources.scratch import cached
from tallyflow.streaming.application import (
    Application,
    Batch,
    Locations,
    Stage,
    foreach_batch,
    run_concurrently,
    write_batches,
)
from tallyflow.streaming.intake import Intake
from tallyflow.streaming.pairing import validate_checkpoint_owner
from tallyflow.streaming.upserts import (
    GROUP_SIZE_SCHEMA,
    UPSERT_SCHEMA,
    published_group_counts,
    track_group_membership,
)


def choice_log(spark: SparkSession, at: Locations) -> Log:
    """Return the intermediate log between the two stages."""
    return at.log(spark, UPSERT_SCHEMA, "choices")


def compact_choices(spark: SparkSession, at: Locations) -> None:
    """Compact `choice_log` to each user's latest choice. Safe to run while the log is in use."""
    choice_log(spark, at).compact(last_records)


def preference_counter(
    spark: SparkSession,
    at: Locations,
    strict: bool = False,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> Application:
    """Count users by their current color and append changed counts as serialized records."""
    log = at.log(spark, counts.COUNT_RECORD_SCHEMA)

    def publish_counts(deltas_df: DataFrame, batch_id: int) -> None:
        changed_df = _update_color_sizes(spark, at, deltas_df, batch_id).filter(
            "is_changed"
        )
        at.publish(log, counts.encode_counts(changed_df, "record_value"), batch_id)

    stages = {
        "choices": _stage_choices(spark, at, strict, line_format),
        "counts": track_group_membership(
            _stream_all_choices(spark, at), at, publish_counts
        ),
    }
    return Application(spark, "preferences", at, stages)


def published_preference_counts(spark: SparkSession, at: Locations) -> DataFrame:
    """Return the latest `n` and `value_hex` published by `preference_counter` for each `color`."""
    return published_group_counts(spark, at, "color")


def choice_feed_log(spark: SparkSession, at: Locations) -> Log:
    """Return the output log of `choice_feed`."""
    return at.log(spark, UPSERT_SCHEMA)


def choice_feed(
    spark: SparkSession,
    at: Locations,
    strict: bool = False,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> Application:
    """Publish every choice, cleaned and keyed by user, for downstream consumers."""
    log = choice_feed_log(spark, at)
    stages = {
        "choices": _stage_choices(spark, at, strict, line_format),
        "feed": write_batches(_stream_all_choices(spark, at), partial(at.publish, log)),
    }
    return Application(spark, "choices", at, stages)


def retraction_log(spark: SparkSession, at: Locations) -> Log:
    """Return the output log of `retraction_publisher`."""
    return at.log(spark, "seq BIGINT, delta INT, color STRING, n BIGINT")


def retraction_publisher(
    spark: SparkSession,
    at: Locations,
    strict: bool = False,
    line_format: LineFormat = DEFAULT_FORMAT,
) -> Application:
    """Append each retraction and addition as a separate row with its color's running count.

    Choices are applied batch by batch, and in `seq` order within a batch.
    """
    member_state = at.state(spark, "members", UPSERT_SCHEMA, "record_key")
    choices_df = _stream_all_choices(spark, at)
    log = retraction_log(spark, at)

    def process_batch(batch: Batch) -> None:
        previous_sizes_df = _color_size_table(spark, at).read(before=batch.number)
        with cached(retractions(batch.rows, batch.opening(member_state))) as changes_df:
            running_counts_df = running_group_sizes(
                changes_df, previous_sizes_df
            ).withColumnRenamed("record_value", "color")
            deltas_df = changes_df.select("record_value", F.col("delta").alias("n"))
            run_concurrently(
                spark,
                lambda: batch.update(member_state, last_records(batch.rows)),
                lambda: _update_color_sizes(spark, at, deltas_df, batch.number),
                lambda: log.append(running_counts_df, batch.number),
            )

    stages = {
        "choices": _stage_choices(spark, at, strict, line_format),
        "changes": foreach_batch(
            choices_df, process_batch, {member_state: choices_df.select("record_key")}
        ),
    }
    return Application(spark, "retractions", at, stages)


def _stream_all_choices(spark: SparkSession, at: Locations) -> DataFrame:
    # Opening the stream creates the log directory, so first check that this is the right output.
    validate_checkpoint_owner(
        Folder(spark, at.output), Folder(spark, at.checkpoint), "choices"
    )
    return choice_log(spark, at).stream(start=0)


def _color_size_table(spark: SparkSession, at: Locations) -> Table:
    """Return the table of user counts, with one row per allowed color that was ever chosen."""
    return at.totals(spark, "color_sizes", f"{GROUP_SIZE_SCHEMA}, is_changed BOOLEAN")


def _update_color_sizes(
    spark: SparkSession, at: Locations, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    table = _color_size_table(spark, at)
    table.replace(
        update_totals(deltas_df, table.read(before=batch_id), "record_value", ["n"]),
        batch_id,
    )
    return table.read(before=batch_id + 1)


def _stage_choices(
    spark: SparkSession, at: Locations, strict: bool, line_format: LineFormat
) -> Stage:
    intake = Intake(spark, at)
    log = choice_log(spark, at)

    def process_batch(batch: Batch) -> None:
        fail_on(batch.rows, preferences.FATAL_REASONS if strict else ())
        run_concurrently(
            spark,
            lambda: intake.record(batch.rows, batch.number),
            lambda: log.append(preferences.extract_choices(batch.rows), batch.number),
        )

    validated_df = preferences.screen_lines(at.stream(spark), line_format)
    return foreach_batch(
        prune_raw_columns(validated_df, "user_name", "color"), process_batch
    )
