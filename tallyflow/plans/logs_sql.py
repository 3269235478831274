"""DuckDB SQL for the expected results of the plans that span the input logs."""

from tallyflow.plans.common_sql import (
    CHOICES,
    LOG_DAY,
    TOKENS,
    TRANSACTIONS,
    floor_to,
    millis,
)

_DELIVERIES = """
deliveries AS (
    SELECT 'text_lines' AS log_name, * FROM text_lines
    UNION ALL SELECT 'color_lines', * FROM color_lines
    UNION ALL SELECT 'bank_transactions', * FROM bank_transactions)"""

_VALIDATION_RESULTS = f"""
{CHOICES}, {TRANSACTIONS},
verdicts AS (
    SELECT 'text_lines' AS log_name, seq,
           CASE WHEN record_value IS NULL THEN 'null_value' END AS reason, record_value
    FROM text_lines
    UNION ALL SELECT 'color_lines', seq, reason, record_value FROM screened_lines
    UNION ALL SELECT 'bank_transactions', seq, reason, record_value FROM screened_transactions)"""

ARCHIVED_RECORDS = f"""
WITH {_DELIVERIES}
SELECT log_name, seq, record_key, record_value, {millis("record_ts")} AS record_ms,
       {LOG_DAY} AS log_day
FROM deliveries"""

FIRST_DELIVERIES = f"""
SELECT DISTINCT seq, record_key, record_value, {millis("record_ts")} AS record_ms
FROM bank_transactions"""

BAD_RECORDS = (
    f"WITH {_VALIDATION_RESULTS} SELECT * FROM verdicts WHERE reason IS NOT NULL"
)

STRICT_REPORT = f"""
WITH {_VALIDATION_RESULTS},
graded AS (
    SELECT *, reason NOT IN ('no_comma', 'color_not_allowed', 'no_name')
              AND NOT (reason = 'null_value' AND log_name = 'bank_transactions') AS is_fatal
    FROM verdicts)
SELECT log_name, count(seq) AS records, count(*) FILTER (WHERE NOT is_fatal) AS dropped,
       count(*) FILTER (WHERE is_fatal) AS fatal,
       min(seq) FILTER (WHERE is_fatal) AS first_fatal_seq,
       arg_min(reason, seq) FILTER (WHERE is_fatal) AS first_fatal_reason,
       fatal = 0 AS passed
FROM (SELECT unnest(['text_lines', 'color_lines', 'bank_transactions']) AS log_name)
LEFT JOIN graded USING (log_name) GROUP BY log_name"""

HOURLY_HEALTH = f"""
WITH {_VALIDATION_RESULTS}, {_DELIVERIES}
SELECT log_name, {floor_to(millis("record_ts"), 3_600_000)} AS hour_ms, count(*) AS records,
       CAST(sum(delivered - 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE record_key IS NULL) AS null_keys, count(reason) AS rejected,
       CAST(sum(coalesce(strlen(d.record_value), 0)) AS BIGINT) AS value_bytes
FROM (SELECT *, count(*) AS delivered FROM deliveries GROUP BY ALL) AS d
JOIN verdicts USING (log_name, seq) GROUP BY log_name, hour_ms"""

HOT_KEYS = f"""
WITH {TOKENS}, {CHOICES}, {TRANSACTIONS},
keyed AS (
    SELECT 'words' AS application, word AS key_text FROM tokens
    UNION ALL SELECT 'preferences', user_name FROM choices
    UNION ALL SELECT 'balances', name FROM transactions),
counted AS (
    SELECT application, key_text, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY application) AS total
    FROM keyed GROUP BY application, key_text)
SELECT application, key_text, n, n / total AS share FROM counted WHERE n * 100 >= total"""

APPLICATION_STATEMENTS = f"""
WITH {TOKENS}, {CHOICES}, {TRANSACTIONS},
figures AS (
    SELECT 'words' AS application, (SELECT count(*) FROM text_lines) AS records,
           (SELECT count(record_value) FROM text_lines) AS accepted,
           count(DISTINCT word) AS result_keys, count(*) AS total_n
    FROM tokens
    UNION ALL
    SELECT 'preferences', (SELECT count(*) FROM color_lines), count(*), count(DISTINCT color),
           count(DISTINCT user_name)
    FROM choices
    UNION ALL
    SELECT 'balances', (SELECT count(*) FROM payloads), count(*), count(DISTINCT name), count(*)
    FROM transactions)
SELECT application, records, accepted, records - accepted AS rejected, result_keys, total_n
FROM figures"""
