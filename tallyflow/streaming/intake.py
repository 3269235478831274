"""Quarantine and audit counts for the records an application ingests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.screening import QUARANTINE_SCHEMA, filter_rejected
from tallyflow.streaming.application import Locations, run_concurrently


class Intake:
    """An application's quarantine log and its audit log of records read and accepted per batch."""

    def __init__(self, spark: SparkSession, at: Locations):
        self.quarantine = at.log(spark, QUARANTINE_SCHEMA, "quarantine")
        self.ledger = at.log(spark, "records BIGINT, accepted BIGINT", "ledger")

    def record(self, validated_df: DataFrame, version: int) -> None:
        """Quarantine a batch's rejected records and log its total and accepted counts."""
        accepted_count = F.count_if(F.col("reason").isNull())
        counts_df = validated_df.agg(
            F.count("*").alias("records"), accepted_count.alias("accepted")
        )
        run_concurrently(
            validated_df.sparkSession,
            lambda: self.quarantine.append(filter_rejected(validated_df), version),
            lambda: self.ledger.append(counts_df, version),
        )

    def statement(self, result_df: DataFrame) -> DataFrame:
        """Return a single-row reconciliation summary.

        It counts the records read, accepted and quarantined, along with the number of keys and the
        sum of `n` in `result_df`.
        """
        metric_columns = ("records", "accepted", "rejected", "result_keys", "total_n")
        quarantined_df = self.quarantine.read().select(F.lit(1).alias("rejected"))
        result_metrics_df = result_df.select(
            F.lit(1).alias("result_keys"), F.col("n").alias("total_n")
        )
        return (
            self.ledger.read()
            .unionByName(quarantined_df, allowMissingColumns=True)
            .unionByName(result_metrics_df, allowMissingColumns=True)
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in metric_columns
                )
            )
        )
