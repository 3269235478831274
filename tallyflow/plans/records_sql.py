"""DuckDB SQL for the expected results of the basic record plans."""

from tallyflow.plans.common_sql import CHOICES, TOKENS, TRANSACTIONS, as_double, millis

LINES_WITH_COMMA = """
SELECT seq, record_key, record_value FROM color_lines WHERE contains(record_value, ',')"""

NAMED_RECORDS = f"""
WITH {TRANSACTIONS} SELECT seq, record_key, record_value FROM payloads WHERE name_text <> ''"""

ALLOWED_UPDATES = """
SELECT DISTINCT seq, record_key, record_value
FROM color_updates WHERE record_value IN ('red', 'green', 'blue')"""

LOWER_CASED_LINES = (
    "SELECT seq, record_key, lower(record_value) AS record_value FROM text_lines"
)

WORD_RECORDS = (
    f"WITH {TOKENS} SELECT seq, pos, record_key, word AS record_value FROM tokens"
)

LINES_BY_USER = """
SELECT seq, string_split(lower(record_value), ',')[1] AS record_key, record_value
FROM color_lines"""

RECORDS_PER_KEY = """
SELECT record_key, count(DISTINCT seq) AS n FROM bank_transactions
WHERE record_key IS NOT NULL AND record_value IS NOT NULL GROUP BY record_key"""

ACCOUNT_TOTALS = (
    f"WITH {TRANSACTIONS} SELECT name, n, {as_double('total')} AS total FROM accounts"
)

ACCOUNT_TIMES = f"WITH {TRANSACTIONS} SELECT name, time_ms FROM accounts"

CHOICE_RECORDS = f"""
WITH {CHOICES}
SELECT seq, user_name AS record_key, color AS record_value, {millis("record_ts")} AS record_ms
FROM choices"""
