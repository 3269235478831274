"""Replay a stored log in batches to simulate a live stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.instants import utc_monday
from tallyflow.sources.files import Folder
from tallyflow.sources.scratch import create_scratch_folder

_DELIVERY_COLUMN = "delivery"


class Replay:
    """Stages all rows of a log, unchanged, and moves them into `inbox` one batch at a time.

    `batch_id` is an integer expression assigning each row to a batch. Lower IDs are delivered first.
    """

    def __init__(self, records: DataFrame, batch_id: Column):
        root = Folder(
            records.sparkSession, create_scratch_folder(records.sparkSession, "replay")
        )
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        self._inbox.create()
        batched = records.withColumn(_DELIVERY_COLUMN, batch_id.cast("long"))
        batched.write.partitionBy(_DELIVERY_COLUMN).parquet(self._waiting.path)

    @property
    def inbox(self) -> str:
        """The input directory for the streaming query."""
        return self._inbox.path

    def deliver(self, batch_id: int) -> None:
        """Move the given batch into `inbox`, if it has any rows."""
        partition_dir = f"{_DELIVERY_COLUMN}={batch_id}"
        if (self._waiting / partition_dir).exists():
            (self._waiting / partition_dir).rename_to(self._inbox / partition_dir)

    def deliver_next(self) -> bool:
        """Move the next batch into `inbox`. Return False if none is pending."""
        pending_ids = self._waiting.numbered(_DELIVERY_COLUMN)
        if pending_ids:
            self.deliver(pending_ids[0])
        return bool(pending_ids)

    def deliver_all(self) -> None:
        """Move all pending batches into `inbox`."""
        while self.deliver_next():
            pass

    @classmethod
    def at_once(cls, records: DataFrame) -> "Replay":
        """Replay all records in a single batch."""
        return cls(records, F.lit(0))

    @classmethod
    def in_log_order(cls, records: DataFrame, deliveries: int) -> "Replay":
        """Replay records in `seq` order, in batches of roughly equal size."""
        probabilities = [i / deliveries for i in range(1, deliveries)]
        boundaries = (
            records.approxQuantile("seq", probabilities, 0.01) if probabilities else []
        )
        exceeds_boundary = (
            (F.col("seq") > boundary).cast("int") for boundary in boundaries
        )
        return cls(records, sum(exceeds_boundary, F.lit(0)))

    @classmethod
    def in_any_order(
        cls, records: DataFrame, deliveries: int, seed: int = 0
    ) -> "Replay":
        """Assign each row to a random batch, so records and duplicates arrive out of order."""
        return cls(records, F.floor(F.rand(seed) * deliveries))

    @classmethod
    def by_week(cls, records: DataFrame) -> "Replay":
        """Replay one batch per UTC week of `record_ts`, oldest first."""
        return cls(records, F.unix_date(utc_monday(F.unix_millis("record_ts"))))
