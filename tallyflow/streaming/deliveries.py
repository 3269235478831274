"""Deduplication by anti-joining each batch against the record IDs of earlier batches.

Spark's streaming deduplication reads and writes its state store once per record, and rewrites the
latest records after a restart. This module stores IDs in sorted Parquet files and processes them
one batch at a time.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.outputs import KeyedTable
from tallyflow.sources.scratch import materialize

_DEDUP_KEYS = ["seq", "_variant"]
# Approximate number of ID ranges per batch to push down to Parquet as filters.
_NUM_RANGES = 32


class DeduplicationState:
    """Tracks every `seq` seen so far. IDs never expire, as duplicates can be arbitrarily late."""

    def __init__(self, spark: SparkSession, path: str):
        self._ids = KeyedTable(spark, path, "seq BIGINT, _variant BOOLEAN", _DEDUP_KEYS)

    def admit(
        self, records: DataFrame, batch_id: int, is_variant: Column | None = None
    ) -> DataFrame:
        """Return one materialized row per previously unseen `seq`. Call this for every batch.

        If two distinct rows can share a `seq` and both must be kept, `is_variant` tells them apart.
        A batch replayed after a crash gets the same rows.
        """
        variant_flag = (
            F.lit(False) if is_variant is None else is_variant.eqNullSafe(True)
        )
        deduplicated_df = records.withColumn("_variant", variant_flag).dropDuplicates(
            _DEDUP_KEYS
        )
        if batch_id:
            deduplicated_df = deduplicated_df.join(
                self.known_near(records, batch_id), _DEDUP_KEYS, "left_anti"
            )
        deduplicated_df = materialize(deduplicated_df)
        self._ids.upsert(
            deduplicated_df.select(*_DEDUP_KEYS).sortWithinPartitions("seq"), batch_id
        )
        return deduplicated_df.select(*records.columns)

    def known_near(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs from earlier batches that fall within the `seq` ranges of `records`.

        Predicate pushdown skips the other Parquet files and pages, such as those between a late
        duplicate and new records.
        """
        seq = F.col("seq")
        min_seq, max_seq = records.agg(F.min(seq), F.max(seq)).first()
        ranges = []
        if min_seq is not None:
            bucket = F.floor(
                (seq - float(min_seq)) / ((max_seq - min_seq + 1) / _NUM_RANGES)
            )
            ranges = records.groupBy(bucket).agg(F.min(seq), F.max(seq)).collect()
        is_in_range = reduce(
            or_, (seq.between(*bounds) for _, *bounds in ranges), F.lit(False)
        )
        return self._ids.written_keys(before=batch_id).filter(is_in_range)
