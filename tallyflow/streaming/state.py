"""Keyed state whose per-batch cost scales with the batch size rather than the state size.

Some steps need a key's pre-batch value, either to retract it or to apply records to it in order.
A stateful function could provide it, but would process all of a hot key's rows in one task. This
module separates state lookup from computation instead. Each batch computes new values with the
batch operators, which pre-aggregate or split hot keys, and appends them to a changelog. The same
query reads the changelog back into a streaming aggregation, which keeps the latest value per key in
Spark's state store. The next batch's keys enter the aggregation without a value, causing it to emit
their stored values through point lookups.

Each batch must therefore be planned after the previous one completes. `Application` ensures this.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.sources.outputs import Log

# Batch ID used to write initial state that predates the first batch.
INITIAL_VERSION = -1


class KeyedState:
    """Named state with one row per key. Keys are never null and never deleted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.name = path.rpartition("/")[2]
        self.keys = list(keys)
        self.columns = row_schema.names
        self.changelog = Log(spark, path, row_schema.toNullable().add("batch", "long"))

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append one row per changed key to the changelog, unless the batch was already written."""
        self.changelog.append(updates_df.withColumn("batch", F.lit(batch_id)), batch_id)


def lookup_state(state_lookups: Mapping[KeyedState, DataFrame]) -> DataFrame:
    """Look up streams of keys and return a stream of state rows in `_held.<state name>`.

    Each batch receives the rows for its own keys, plus those updated by the previous batch.
    All states share one aggregation, since a query in update mode supports only one.
    """
    streams = []
    for state, keys_df in state_lookups.items():
        key = F.struct(*state.keys).alias(f"{state.name}_key")
        row = F.struct(*state.columns).alias(state.name)
        streams += [
            state.changelog.stream().select(key, row, "batch"),
            keys_df.dropna().select(key),
        ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    latest_state = F.max_by(
        F.struct(*(state.name for state in state_lookups)), "batch"
    ).alias("_held")
    group_columns = [f"{state.name}_key" for state in state_lookups]
    if any(len(state.keys) > 1 for state in state_lookups):
        # Spark sorts the aggregation input; a leading hash avoids most composite key comparisons.
        group_columns.insert(0, F.xxhash64(*group_columns).alias("_hash"))
    return (
        combined_df.groupBy(*group_columns).agg(latest_state).select("_held").dropna()
    )
