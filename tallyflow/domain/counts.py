"""Count record wire format: a UTF-8 key and an 8-byte big-endian count (null for a tombstone)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.wire import decode_long, decode_text, encode_long, encode_text
from tallyflow.operators.screening import first_true

COUNT_RECORD_SCHEMA = "record_key BINARY, record_value BINARY"


def encode_counts(counts: DataFrame, key_col: str) -> DataFrame:
    """Serialize `key_col` and `n` as count records."""
    return counts.select(
        encode_text(F.col(key_col)).alias("record_key"),
        encode_long(F.col("n")).alias("record_value"),
    )


def validate_counts(records: DataFrame) -> DataFrame:
    """Add `key_text`, `n` and the quarantine `reason`. Tombstones are valid and have a null `n`."""
    decoded = records.withColumns(
        {
            "key_text": decode_text(F.col("record_key")),
            "n": decode_long(F.col("record_value")),
        }
    )
    reason = first_true(
        null_key=F.col("record_key").isNull(),
        bad_key=F.col("key_text").isNull(),
        bad_value=F.col("record_value").isNotNull() & F.col("n").isNull(),
    )
    return decoded.withColumn("reason", reason)


def current_counts(records: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return each key's latest `n` and `value_hex` by `order_col`, excluding deleted keys.

    Expects valid records.
    """
    latest = records.groupBy("record_key").agg(
        F.max_by(decode_long(F.col("record_value")), order_col).alias("n")
    )
    return latest.dropna(subset="n").select(
        decode_text(F.col("record_key")).alias(key_col),
        "n",
        F.hex(encode_long(F.col("n"))).alias("value_hex"),
    )
