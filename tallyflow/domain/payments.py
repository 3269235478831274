"""Producer-side transformations that turn typed and synthetic payments into transaction records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.instants import format_instant
from tallyflow.functions.json_text import json_object, json_string, quoted
from tallyflow.functions.numbers import format_double, is_finite, round_to_cents
from tallyflow.operators.dedupe import keep_first_attempts
from tallyflow.operators.screening import first_true
from tallyflow.sources.records import PAYMENT_SCHEMA, RECORD_SCHEMA

PUBLISHED_SCHEMA = f"{RECORD_SCHEMA}, payment_id BIGINT"
QUARANTINE_SCHEMA = f"{PAYMENT_SCHEMA}, reason STRING"

# Default customers and maximum amount for synthetic demo traffic.
DEMO_CUSTOMERS = ("John", "Smith", "Mike", "David", "Brown", "White")
DEMO_MAX_AMOUNT = 10.0


def validate_payments(attempts: DataFrame) -> DataFrame:
    """Deduplicate payments by keeping the first attempt, and add the quarantine `reason`.

    A retry cannot correct an invalid first attempt.
    """
    reason = first_true(
        null_name=F.col("customer_name").isNull(),
        null_amount=F.col("amount").isNull(),
        amount_not_finite=~is_finite(F.col("amount")),
        null_time=F.col("paid_at").isNull(),
    )
    return (
        keep_first_attempts(attempts, "payment_id")
        .drop("sends")
        .withColumn("reason", reason)
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Serialize payments as compact JSON transaction records keyed by customer.

    Amounts are rounded to cents and times have millisecond precision. All three fields are always
    written, with null for missing or non-finite values.
    """
    value = json_object(
        name=json_string(F.col("customer_name")),
        amount=format_double(F.col("amount")),
        time=quoted(format_instant(F.unix_millis("paid_at"))),
    )
    return payments.withColumn("amount", round_to_cents(F.col("amount"))).select(
        "seq",
        F.col("customer_name").alias("record_key"),
        value.alias("record_value"),
        F.col("paid_at").alias("record_ts"),
        "payment_id",
    )


def synthetic_payments(
    events: DataFrame,
    seed: int = 0,
    customers: Sequence[str] = DEMO_CUSTOMERS,
    max_amount: float = DEMO_MAX_AMOUNT,
) -> DataFrame:
    """Generate one payment per input row, with a uniformly sampled customer and amount.

    `events` needs `seq` and `record_ts`, and can be a range, a rate stream or a real log whose
    traffic is being simulated. Sampling depends only on `seq` and `seed`, so it is deterministic
    across task retries.
    """

    def sample_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64("seq", F.lit(seed), F.lit(salt)), upper_bound)

    customer = F.get(
        F.lit(list(customers)), sample_int("customer", len(customers)).cast("int")
    )
    return events.select(
        "seq",
        F.col("seq").alias("payment_id"),
        customer.alias("customer_name"),
        (sample_int("amount", 2**53) / 2**53 * max_amount).alias("amount"),
        F.col("record_ts").alias("paid_at"),
    )
