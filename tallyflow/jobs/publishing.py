"""Publish typed payments to a transaction log exactly once, even across retries and reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import payments
from tallyflow.operators.screening import filter_accepted
from tallyflow.sources.outputs import Log, anti_join_by_id
from tallyflow.sources.records import PAYMENT_SCHEMA, read_log
from tallyflow.sources.scratch import cached


def transaction_log(spark: SparkSession, output: str) -> Log:
    """Return the log of published transactions, which the balance application can read as input."""
    return Log(spark, f"{output}/log", payments.PUBLISHED_SCHEMA)


def quarantine_log(spark: SparkSession, output: str) -> Log:
    """Return the log of rejected payments, each with its `reason`."""
    return Log(spark, f"{output}/quarantine", payments.QUARANTINE_SCHEMA)


def publish_payments(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append the payments not yet published or quarantined, and return the full log."""
    log = transaction_log(spark, output)
    quarantine = quarantine_log(spark, output)
    processed_ids = (
        log.read().select("payment_id").union(quarantine.read().select("payment_id"))
    )
    attempts = read_log(spark, source, PAYMENT_SCHEMA)
    first_attempts = payments.validate_payments(attempts)
    if quarantine.next_version():
        first_attempts = anti_join_by_id(
            first_attempts, processed_ids, "payment_id", ids=attempts
        )
    with cached(first_attempts) as pending:
        if not pending.isEmpty():
            quarantine.append(pending.filter(F.col("reason").isNotNull()))
            log.append(payments.encode_payments(filter_accepted(pending)))
    return log.read()
