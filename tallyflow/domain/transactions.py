"""Transactions from a log of JSON records such as {"name":"Ann","amount":1.25,"time":"...Z"}.

This module decides what every balance job accepts. The name in the payload is the account,
exactly as written, whatever the record's key. Each `seq` counts once. A rejected record may come
again repaired, under the same `seq`, and then counts for the first time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.instants import format_instant, parse_instant
from tallyflow.functions.json_text import (
    is_string,
    json_members,
    json_object,
    json_string,
    normalize_json_quotes,
    scalar_text,
)
from tallyflow.functions.numbers import parse_double, parse_money, round_to_cents
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.operators.records import with_column_once
from tallyflow.operators.screening import (
    filter_accepted,
    first_true,
    screen,
    prune_raw_columns,
)

PAYLOAD_FIELDS = ("name", "amount", "time")
FATAL = ("malformed_json", "bad_name", "bad_amount", "missing_time")


def with_payload(records: DataFrame) -> DataFrame:
    """Add a `payload` struct of JSON fields, null unless the value is a strict JSON object."""
    return with_column_once(
        records, "payload", json_members(F.col("record_value"), PAYLOAD_FIELDS)
    )


def screen_transactions(records: DataFrame) -> DataFrame:
    """Add `name`, `amount`, `amount_text`, `time_ms`, `time_valid` and the quarantine `reason`.

    `amount` has six decimal places. A time that is present but not a valid UTC instant is not
    rejected: it falls back to the record timestamp, which unlike wall-clock time is deterministic.
    """
    name, amount, time = (
        scalar_text(F.col("payload")[field]) for field in PAYLOAD_FIELDS
    )
    payload_time_ms = F.col("stated_ms")
    typed = (
        with_payload(records)
        .withColumns({"name": name, "amount_text": amount, "time_text": time})
        .withColumn("stated_ms", parse_instant(F.col("time_text")))
        .withColumns(
            {
                "amount": parse_money(F.col("amount_text")),
                "time_ms": F.coalesce(payload_time_ms, F.unix_millis("record_ts")),
                "time_valid": payload_time_ms.isNotNull(),
            }
        )
    )
    return screen(
        typed,
        null_value=F.col("record_value").isNull(),
        malformed_json=F.col("payload").isNull(),
        no_name=F.col("payload.name").isNull() | (F.col("name") == ""),
        bad_name=F.col("name").isNull(),
        bad_amount=F.col("amount").isNull(),
        missing_time=F.col("time_text").isNull(),
    ).drop("payload", "time_text", "stated_ms")


def validate_and_deduplicate(records: DataFrame, *parsed_columns: str) -> DataFrame:
    """Validate and deduplicate the log, keeping `parsed_columns` and raw data for rejected rows."""
    validated = prune_raw_columns(screen_transactions(records), *parsed_columns)
    return deduplicate_records(validated, is_variant=F.col("reason").isNotNull())


def account_names(records: DataFrame) -> DataFrame:
    """Extract each valid record's `name` cheaply. Skips validation, so may include invalid rows."""
    return _extract_fields_fast(records, "name").select("name")


def account_times(records: DataFrame) -> DataFrame:
    """Extract each record's `name` and `time_ms` without validation, like `account_names`."""
    time_ms = F.coalesce(parse_instant(F.col("time")), F.unix_millis("record_ts"))
    return _extract_fields_fast(records, "name", "time").select(
        "name", time_ms.alias("time_ms")
    )


def valid_deliveries(records: DataFrame, *columns: str) -> DataFrame:
    """Return `seq` and the given raw or parsed `columns` of valid records, including duplicates."""
    return filter_accepted(screen_transactions(records)).select("seq", *columns)


def accepted_transactions(records: DataFrame, *columns: str) -> DataFrame:
    """Return `seq` and the given raw or parsed `columns` of valid records, deduplicated."""
    return deduplicate_records(valid_deliveries(records, *columns))


def repair_transactions(quarantined: DataFrame) -> DataFrame:
    """Rewrite the quarantined records that parse leniently as strict JSON, keyed by name.

    Some producers use single quotes, unquoted field names or single-element arrays around values.
    Name, amount and time are preserved exactly. `seq`, `record_ts` and `reason` are unchanged.
    """
    normalized = quarantined.withColumn(
        "record_value", normalize_json_quotes(F.col("record_value"), PAYLOAD_FIELDS)
    )
    name, amount, time = (
        scalar_text(F.col("payload")[field]) for field in PAYLOAD_FIELDS
    )
    value = json_object(name=json_string(name), amount=amount, time=json_string(time))
    is_valid = (name != "") & parse_money(amount).isNotNull() & time.isNotNull()
    valid = with_payload(normalized).filter(is_valid)
    return valid.withColumns({"record_key": name, "record_value": value}).drop(
        "payload"
    )


def extract_texts(records: DataFrame) -> DataFrame:
    """Extract `name` and `time_text` without validation, using empty strings for missing values."""
    name, time = (scalar_text(F.col("payload")[field]) for field in ("name", "time"))
    texts = with_payload(records).select(
        "seq", name.alias("name"), time.alias("time_text")
    )
    return deduplicate_records(texts.fillna(""))


def extract_amounts(records: DataFrame) -> DataFrame:
    """Extract `amount` rounded to cents, with `outcome` 'found', 'absent' (0.0) or 'bad' (null)."""
    field = F.col("payload.amount")
    parsed = with_payload(records).withColumn(
        "number", parse_double(scalar_text(field))
    )
    is_absent = F.col("record_value").isNull() | (
        F.col("payload").isNotNull() & field.isNull()
    )
    outcome = first_true(
        found=F.col("number").isNotNull(), absent=is_absent, bad=F.lit(True)
    )
    amount = F.when(is_absent, 0.0).otherwise(round_to_cents(F.col("number")))
    return deduplicate_records(
        parsed.select("seq", outcome.alias("outcome"), amount.alias("amount"))
    )


def normalize_times(records: DataFrame) -> DataFrame:
    """Extract string-valued times as `raw_time`, adding `time_ms` and `time_text` where valid."""
    field = F.col("payload.time")
    string_times = with_payload(records).filter(is_string(field))
    return (
        deduplicate_records(
            string_times.select("seq", scalar_text(field).alias("raw_time"))
        )
        .withColumn("time_ms", parse_instant(F.col("raw_time")))
        .withColumn("time_text", format_instant(F.col("time_ms")))
    )


def _extract_fields_fast(records: DataFrame, *fields: str) -> DataFrame:
    """Return `record_ts` and `fields` as strings, guaranteed correct only for valid records.

    If a payload has no escapes and contains each field exactly once, as a string, the values are
    extracted with substring operations instead of the JSON parser.
    """
    text = F.col("record_value")
    use_fast_path, values = ~text.contains("\\"), []
    for field in fields:
        tail = F.substring_index(text, f'"{field}"', -1)
        use_fast_path &= tail.startswith(':"') & (
            F.substring_index(text, f'"{field}"', 2) == text
        )
        values.append(
            F.substring_index(F.substring_index(tail, '"', 2), '"', -1).alias(field)
        )
    extracted = with_column_once(
        records, "cut", F.when(use_fast_path, F.struct(*values))
    )
    parsed = with_payload(
        extracted.withColumn("record_value", F.when(F.col("cut").isNull(), text))
    )
    field_exprs = {
        field: F.coalesce(F.col("cut")[field], scalar_text(F.col("payload")[field]))
        for field in fields
    }
    return parsed.withColumns(field_exprs).select("record_ts", *fields)
