"""Plans that parse `bank_transactions` payloads and serialize `payment_sends` payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import payments, transactions
from tallyflow.functions.json_text import scalar_text
from tallyflow.functions.numbers import parse_double, round_to_cents
from tallyflow.jobs import backfills, publishing
from tallyflow.operators.dedupe import deduplicate_records, keep_first_attempts
from tallyflow.operators.screening import filter_rejected
from tallyflow.plans.common import (
    cast_decimals_to_double,
    load,
    load_to_parse,
    log_path,
)
from tallyflow.sources.scratch import create_scratch_folder


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid transactions to a typed table and quarantine the rest."""
    source = log_path(data_dir, "bank_transactions")
    output = create_scratch_folder(spark, "transactions")
    return cast_decimals_to_double(backfills.typed_transactions(spark, source, output))


def repair_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-serialize rejected transactions with recoverable formatting errors as strict JSON."""
    validated_df = transactions.screen_transactions(
        load_to_parse(spark, data_dir, "bank_transactions")
    )
    repaired_df = transactions.repair_transactions(
        deduplicate_records(filter_rejected(validated_df))
    )
    return repaired_df.selectExpr(
        "seq", "reason", "record_key AS name", "record_value AS repaired"
    )


def extract_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's name and time as text, using an empty string if missing."""
    return transactions.extract_texts(
        load_to_parse(spark, data_dir, "bank_transactions")
    )


def extract_json_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's amount rounded to cents, using zero if missing."""
    return transactions.extract_amounts(
        load_to_parse(spark, data_dir, "bank_transactions")
    )


def normalize_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payload timestamp to epoch milliseconds and a canonical string."""
    return transactions.normalize_times(
        load_to_parse(spark, data_dir, "bank_transactions")
    )


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each payment attempt's amount to cents, as it would be published."""
    attempts = load(spark, data_dir, "payment_sends")
    return attempts.select("seq", round_to_cents(F.col("amount")).alias("rounded"))


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each payment attempt to the exact record that consumers would receive."""
    records = payments.encode_payments(load(spark, data_dir, "payment_sends"))
    return records.select("seq", "record_key", "record_value")


def dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries, returning each payment's first attempt and total attempt count."""
    first_attempts = keep_first_attempts(
        load(spark, data_dir, "payment_sends"), "payment_id"
    )
    paid_ms = F.unix_millis("paid_at").alias("paid_ms")
    return first_attempts.select(
        "payment_id", "seq", "customer_name", "amount", paid_ms, "sends"
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each complete payment once, and read the transaction log back."""
    source = log_path(data_dir, "payment_sends")
    output = create_scratch_folder(spark, "published")
    return _with_payload_fields(
        publishing.publish_payments(spark, source, output), "payment_id"
    )


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic load test transactions with the log's timing but no real accounts."""
    timestamps = deduplicate_records(
        load(spark, data_dir, "bank_transactions").select("seq", "record_ts")
    )
    return _with_payload_fields(
        payments.encode_payments(payments.synthetic_payments(timestamps)), "seq"
    )


def _with_payload_fields(records: DataFrame, id_column: str) -> DataFrame:
    return transactions.with_payload(records).select(
        id_column,
        "record_key",
        parse_double(F.col("payload.amount")).alias("amount"),
        scalar_text(F.col("payload.time")).alias("time_text"),
        "record_value",
    )
