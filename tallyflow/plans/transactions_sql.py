"""DuckDB SQL for the expected results of the transaction and payment plans."""

from tallyflow.plans.common_sql import (
    PAYMENTS,
    TRANSACTIONS,
    as_double,
    cents,
    instant_text,
    millis,
    number,
)

_NAME_JSON = r"""replace(replace(
    CAST(to_json(customer_name) AS VARCHAR), chr(8232), '\u2028'), chr(8233), '\u2029')"""
# Serializes a row to JSON. Requires customer_name, a rounded amount below 1e16, and paid_ms.
_TRANSACTION_JSON = rf"""
'{{"name":' || coalesce({_NAME_JSON}, 'null')
|| ',"amount":' || coalesce(
    CASE WHEN abs(amount) < 1e7 THEN CAST(amount AS VARCHAR)
         ELSE regexp_replace(replace(CAST(amount AS VARCHAR), '.', ''), '(\d)(\d+?)0*$', '\1.\2')
              || 'E' || (strpos(CAST(abs(amount) AS VARCHAR), '.') - 2)
    END, 'null')
|| ',"time":' || coalesce('"' || {instant_text("paid_ms")} || '"', 'null') || '}}'"""

TYPED_TRANSACTIONS = f"""
WITH {TRANSACTIONS}
SELECT seq, name, {as_double("amount")} AS amount, time_ms, time_valid FROM transactions"""

EXTRACTED_TEXTS = f"""
WITH {TRANSACTIONS}
SELECT seq, coalesce(name_text, '') AS name, coalesce(time_text, '') AS time_text FROM payloads"""

EXTRACTED_AMOUNTS = f"""
WITH {TRANSACTIONS}
SELECT seq,
       CASE WHEN found IS NOT NULL THEN 'found'
            WHEN record_value IS NULL OR (is_object AND amount_type IS NULL) THEN 'absent'
            ELSE 'bad'
       END AS outcome,
       CASE WHEN outcome = 'absent' THEN 0 ELSE {cents("found")} END AS amount
FROM (SELECT *, {number("amount_text")} AS found FROM payloads)"""

NORMALIZED_TIMES = f"""
WITH {TRANSACTIONS}
SELECT seq, s.time_text AS raw_time, stated_ms AS time_ms, {instant_text("stated_ms")} AS time_text
FROM screened_transactions AS s WHERE time_type = 'VARCHAR'"""

ROUNDED_AMOUNTS = f"SELECT seq, {cents('amount')} AS rounded FROM payment_sends"

ENCODED_ATTEMPTS = f"""
SELECT seq, customer_name AS record_key, {_TRANSACTION_JSON} AS record_value
FROM (SELECT seq, customer_name, {cents("amount")} AS amount, {millis("paid_at")} AS paid_ms
      FROM payment_sends)"""

FIRST_ATTEMPTS = f"""
WITH {PAYMENTS}
SELECT payment_id, seq, customer_name, amount, {millis("paid_at")} AS paid_ms, sends
FROM first_sends"""

PUBLISHED_PAYMENTS = f"""
WITH {PAYMENTS}
SELECT payment_id, customer_name AS record_key, amount, {instant_text("paid_ms")} AS time_text,
       {_TRANSACTION_JSON} AS record_value
FROM payments"""
