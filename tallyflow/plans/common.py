"""Shared plan helpers for loading logs, creating output locations and replaying logs as streams."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyflow.domain import preferences
from tallyflow.domain.transactions import accepted_transactions
from tallyflow.sources.records import (
    PAYMENT_SCHEMA,
    RECORD_SCHEMA,
    WIRE_RECORD_SCHEMA,
    read_log,
    ensure_min_partitions,
)
from tallyflow.sources.replay import Replay
from tallyflow.sources.scratch import create_scratch_folder
from tallyflow.streaming.application import Application, Locations
from tallyflow.streaming.suite import Suite

LOG_SCHEMAS = {
    "text_lines": RECORD_SCHEMA,
    "color_lines": RECORD_SCHEMA,
    "color_updates": RECORD_SCHEMA,
    "bank_transactions": RECORD_SCHEMA,
    "payment_sends": PAYMENT_SCHEMA,
    "prior_balances": RECORD_SCHEMA,
    "prior_counts": WIRE_RECORD_SCHEMA,
}

# Default cutoffs for plans that compare against an earlier state or use a holdout set.
EARLIER_STATE = datetime(2025, 3, 17, tzinfo=timezone.utc)
HOLDOUT_START = datetime(2025, 3, 24, tzinfo=timezone.utc)
# Number of deliveries a replayed log is split into. The application restarts between them.
NUM_DELIVERIES = 2


def log_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named log from `data_dir` with its declared schema."""
    return read_log(spark, log_path(data_dir, name), LOG_SCHEMAS[name])


def load_to_parse(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named log with enough partitions for expensive per-record processing."""
    return ensure_min_partitions(load(spark, data_dir, name))


def load_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the accepted transactions, selecting `seq` and the given columns."""
    return accepted_transactions(
        load_to_parse(spark, data_dir, "bank_transactions"), *columns
    )


def load_choices(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the valid color preferences, keyed by user."""
    screened_df = preferences.screen_lines(load(spark, data_dir, "color_lines"))
    return preferences.extract_choices(screened_df, *extra_cols)


def in_any_order(spark: SparkSession, data_dir: str, name: str) -> Replay:
    """Create a replay that delivers the named log out of order."""
    return Replay.in_any_order(load_to_parse(spark, data_dir, name), NUM_DELIVERIES)


def in_log_order(spark: SparkSession, data_dir: str, name: str) -> Replay:
    """Create a replay that delivers the named log in ascending `seq` order."""
    return Replay.in_log_order(load_to_parse(spark, data_dir, name), NUM_DELIVERIES)


def create_locations(spark: SparkSession, source_path: str) -> Locations:
    """Create new output and checkpoint locations for an application that reads `source_path`."""
    root_dir = create_scratch_folder(spark, "application")
    return Locations(source_path, f"{root_dir}/output", f"{root_dir}/checkpoint")


def run_replays(application: Application | Suite, *replays: Replay) -> None:
    """After each delivery, start the application, process all available data and stop it."""
    while any([replay.deliver_next() for replay in replays]):
        application.catch_up()


def build_and_run(
    spark: SparkSession,
    app_factory: Callable[[SparkSession, Locations], Application],
    replay: Replay,
) -> Locations:
    """Build an application, run it over the full replay and return its locations."""
    locations = create_locations(spark, replay.inbox)
    run_replays(app_factory(spark, locations), replay)
    return locations


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, rounding to the nearest representable value."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
