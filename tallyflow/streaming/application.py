"""Shared building blocks for streaming applications: locations, micro-batches and query lifecycle."""

import threading
import time
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyflow.session import local_defaults, with_defaults
from tallyflow.sources.broker import Topic
from tallyflow.sources.files import Folder
from tallyflow.sources.outputs import Log, Table, semi_join
from tallyflow.sources.records import RECORD_SCHEMA, get_log_start_version, stream_log
from tallyflow.sources.scratch import materialize, scratch_scope
from tallyflow.streaming.deliveries import DeduplicationState
from tallyflow.streaming.pairing import validate_pairing
from tallyflow.streaming.state import KeyedState, lookup_state

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns a process per rename.
_MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Locations:
    """Input, output and checkpoint locations of an application.

    `output` and `checkpoint` form a pair owned by a single application. `input` is None if the
    application has no single input. If `publish_to` is set, keyed records appended to
    `<output>/log` are also sent to that topic. If `batch_bytes` is set, each batch reads only the
    oldest pending input, up to approximately that size.
    """

    input: str | Topic | None
    output: str
    checkpoint: str
    publish_to: Topic | None = None
    batch_bytes: int | None = None

    def stream(
        self, spark: SparkSession, schema: str = RECORD_SCHEMA, name: str = "input"
    ) -> DataFrame:
        """Read the input as a stream. Each input of an application needs a unique `name`."""
        if not isinstance(self.input, Topic):
            start_version = self._start_in(spark, self.input, name)
            return stream_log(
                spark, self.input, schema, self.batch_bytes, start_version
            )
        if schema != RECORD_SCHEMA:
            raise ValueError(
                "a topic holds text records; typed rows must come from a folder"
            )
        return self.input.stream(spark, self.batch_bytes)

    def log(
        self, spark: SparkSession, schema: StructType | str, name: str = "log"
    ) -> Log:
        """Return the named output log."""
        return Log(spark, f"{self.output}/{name}", schema)

    def state(
        self, spark: SparkSession, name: str, schema: StructType | str, *keys: str
    ) -> KeyedState:
        """Return the named keyed state, which can be arbitrarily large."""
        return KeyedState(spark, f"{self.checkpoint}/states/{name}", schema, keys)

    def deliveries(self, spark: SparkSession) -> DeduplicationState:
        """Return the deduplication state that tracks processed record IDs."""
        return DeduplicationState(spark, f"{self.checkpoint}/deliveries")

    def totals(self, spark: SparkSession, name: str, schema: StructType | str) -> Table:
        """Return a named state table small enough for each batch to read and overwrite in full."""
        return Table(spark, f"{self.checkpoint}/totals/{name}", schema)

    def publish(self, log: Log, records: DataFrame, version: int) -> bool:
        """Call `Log.append` on keyed records and send them to the topic, if any, at least once."""
        is_new = log.append(records, version)
        if self.publish_to is not None:
            self.publish_to.send(log.read_version(version))
        return is_new

    def _start_in(self, spark: SparkSession, path: str, name: str) -> int:
        """Return the starting version for an input log, checkpointing it on the first call."""
        marker_dir = Folder(spark, f"{self.checkpoint}/starts/{name}")
        if not marker_dir.exists():
            (marker_dir / str(get_log_start_version(spark, path))).create()
        return max(marker_dir.numbered(), default=0)


@dataclass(frozen=True)
class Batch:
    """A materialized micro-batch. After a crash it is replayed with the same ID and rows."""

    rows: DataFrame
    number: int
    held: DataFrame | None = None

    @cached_property
    def size(self) -> int:
        return self.rows.count()

    def without_copies(
        self, dedup_state: DeduplicationState, is_variant: Column | None = None
    ) -> "Batch":
        """Return this batch deduplicated against `dedup_state`."""
        return replace(self, rows=dedup_state.admit(self.rows, self.number, is_variant))

    def opening(self, state: KeyedState, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the pre-batch rows of `state` for this batch's keys, or for `keys_df` if given.

        The keys must be included in the stage's state lookups.
        """
        state_df = self.held.select(state.name).dropna().select(f"{state.name}.*")
        if keys_df is None:
            return semi_join(state_df, self.rows.select(*state.keys), at_most=self.size)
        return semi_join(state_df, keys_df)

    def update(self, state: KeyedState, updates_df: DataFrame) -> None:
        """Upsert changed keys into `state`. Empty batches skip this to avoid triggering another."""
        if self.size:
            state.update(updates_df, self.number)


class Stage(NamedTuple):
    """A streaming query, and whether it reads back the output of its own earlier batches."""

    writer: DataStreamWriter
    feeds_back: bool = False


@dataclass(frozen=True)
class Application:
    """A group of related streaming queries, ordered from upstream to downstream."""

    spark: SparkSession
    name: str
    at: Locations
    stages: Mapping[str, Stage]
    # Number of output versions that predate batch 0, if a lost checkpoint was restored.
    inherited: int = 0

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._check_locations()
        for stage_name, stage in self.stages.items():
            if stage.feeds_back:
                self._catch_up_stepwise(stage_name)
            else:
                with self._running(stage_name, availableNow=True) as query:
                    query.awaitTermination()

    def _catch_up_stepwise(self, stage_name: str) -> None:
        """Plan batches one at a time, since `availableNow` would fix all end offsets at startup."""
        if self.at.batch_bytes is not None:
            with self._running(stage_name, processingTime="0 seconds") as query:
                query.processAllAvailable()
            return
        checkpoint = Folder(self.spark, f"{self.at.checkpoint}/{stage_name}")
        planned, committed = (
            (checkpoint / log).numbered()[-1:] for log in ("offsets", "commits")
        )
        # A batch interrupted by a crash is replayed first, with only its original input.
        for _ in range(1 + (planned != committed)):
            with self._running(stage_name, once=True) as query:
                query.awaitTermination()

    @contextmanager
    def live(self, interval: str = "10 seconds") -> Iterator[list[StreamingQuery]]:
        """Run the queries until the context exits, then let in-flight batches finish."""
        self._check_locations()
        with ExitStack() as stack:
            queries = [
                stack.enter_context(self._running(stage_name, processingTime=interval))
                for stage_name in self.stages
            ]
            yield queries
            for query in queries:
                _stop_between_batches(query)

    @contextmanager
    def _running(self, stage_name: str, **trigger_options) -> Iterator[StreamingQuery]:
        checkpoint = Folder(self.spark, self.at.checkpoint)
        writer = (
            self.stages[stage_name]
            .writer.queryName(
                f"{self.name}.{stage_name}.{zlib.crc32(checkpoint.path.encode()):08x}"
            )
            .option("checkpointLocation", f"{checkpoint.path}/{stage_name}")
            .trigger(**trigger_options)
        )
        defaults = _STATE_DEFAULTS | local_defaults(self.spark)
        if checkpoint.is_mounted:
            defaults |= _MOUNTED_DEFAULTS
        # A query copies the session configuration when it starts.
        with _query_start_lock, with_defaults(self.spark, defaults):
            query = writer.start()
        try:
            yield query
        finally:
            query.stop()

    def _check_locations(self) -> None:
        folders = (
            Folder(self.spark, path) for path in (self.at.output, self.at.checkpoint)
        )
        validate_pairing(*folders, list(self.stages), self.inherited)


def foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[Batch], None],
    state_lookups: Mapping[KeyedState, DataFrame] | None = None,
) -> Stage:
    """Build a stage that passes each batch's new or updated rows to `process_batch`.

    `state_lookups` maps each state that `process_batch` reads to a stream of the keys it needs.

    The rows are materialized first so they can be read repeatedly. Caching is not enough: in a
    self-join, Spark ignores the cached output of a stateful operator and would rerun the operator.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            materialized_df = materialize(batch_df)
            if state_lookups:
                input_df = materialized_df.filter(F.col("_held").isNull()).drop("_held")
                process_batch(
                    Batch(input_df, batch_id, materialized_df.select("_held.*"))
                )
            else:
                process_batch(Batch(materialized_df, batch_id))

    if state_lookups:
        stream_df = stream_df.unionByName(
            lookup_state(state_lookups), allowMissingColumns=True
        )
    return Stage(
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        feeds_back=bool(state_lookups),
    )


def write_batches(
    stream_df: DataFrame, write: Callable[[DataFrame, int], bool]
) -> Stage:
    """Build a stage that writes each batch unchanged, using the batch ID as the output version."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            if not write(batch_df, batch_id):
                # A replayed batch must still be evaluated, or Spark will not commit its state.
                batch_df.count()

    return Stage(stream_df.writeStream.outputMode("update").foreachBatch(write_batch))


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently and wait for all of them.

    They inherit the caller's scratch scope and job group, so stopping a query cancels them.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    for future in futures:
        future.result()


def catch_up(applications: Sequence[Application]) -> None:
    """Process the pending input of all applications concurrently, then stop."""
    run_concurrently(
        applications[0].spark, *(application.catch_up for application in applications)
    )


def run_until(
    stop_event: threading.Event, applications: Sequence[Application], interval: str
) -> None:
    """Run applications concurrently until `stop_event` is set or one fails, then stop them all."""
    with ExitStack() as stack:
        queries = [
            query
            for application in applications
            for query in stack.enter_context(application.live(interval))
        ]
        while not stop_event.wait(timeout=1):
            for query in queries:
                if error := query.exception():
                    raise error


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop the query after its current batch. Interrupting a batch is safe but wastes its work."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_ts = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_ts
    ):
        time.sleep(0.02)
    query.stop()
