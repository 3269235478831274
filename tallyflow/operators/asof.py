"""As-of (point-in-time) join of events to a table's value at event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordered import KeyOrder
from tallyflow.sources.scratch import materialize


def as_of_join(
    events: DataFrame, updates: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add a struct `output_col` with the `seq` and `record_value` in effect at each event's time.

    The match is the update with the highest `seq` whose `record_key` equals the join key and whose
    `record_ts` is at or before the event's, or null if there is none. Both sides are unioned into
    one timeline per key, so this costs a sort and avoids the fan-out of a range join.
    """
    event_time = F.unix_micros("record_ts").alias("_moment")
    versions = (
        updates.filter(F.col("record_key").isNotNull())
        .groupBy(F.col("record_key").alias(join_key), event_time)
        .agg(F.max(F.struct("seq", "record_value")).alias(output_col))
    )
    # Version rows have a null `seq`, so they sort before events with the same timestamp.
    timeline = events.select("*", event_time).unionByName(
        versions, allowMissingColumns=True
    )
    order = KeyOrder(materialize(timeline), join_key, "_moment", "seq")
    joined = order.running(maxima={output_col: F.col(output_col)})
    return joined.filter(F.col("seq").isNotNull()).drop("_moment")
