"""Shared DuckDB SQL fragments used to define the plans' expected results.

Each log must be registered as a view with the same name. DuckDB parses JSON slightly less strictly
than this library does, so JSON grammar edge cases are tested in Python instead.
"""


def as_double(decimal: str) -> str:
    """Cast to the nearest double. DuckDB's direct cast of a wide decimal can be off by one ULP."""
    return f"CAST(CAST({decimal} AS VARCHAR) AS DOUBLE)"


def floor_to(number: str, step: int) -> str:
    return f"({number} - ({number} % {step} + {step}) % {step})"


def millis(timestamp: str) -> str:
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def utc_date(ms: str) -> str:
    return f"CAST(make_timestamp({ms} * 1000) AS DATE)"


def instant_text(ms: str) -> str:
    return f"replace(strftime(make_timestamp({ms} * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"


def instant_ms(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
    parsed = f"TRY_CAST(rtrim(left({text}, 23), 'Z') AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {millis(parsed)} END"


def number(text: str) -> str:
    """Parse a JSON number as a double, or NULL if it is invalid or not finite."""
    pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    value = f"TRY_CAST({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def money(text: str) -> str:
    return f"CASE WHEN abs({number(text)}) < 1e22 THEN TRY_CAST({text} AS DECIMAL(29, 6)) END"


def cents(double: str) -> str:
    return f"CASE WHEN isfinite({double}) THEN CAST(printf('%.2f', {double}) AS DOUBLE) END"


def json_members(log_name: str, *field_names: str) -> str:
    """Deduplicate a log and add `is_object`, plus `<name>_type` and `<name>_text` per field."""
    field_columns = ",\n".join(f"""
        arg_max(m.type, m.id) FILTER (WHERE m.key = '{name}') AS {name}_type,
        CASE WHEN {name}_type NOT IN ('OBJECT', 'ARRAY')
             THEN arg_max(m.value, m.id) FILTER (WHERE m.key = '{name}') ->> '$'
        END AS {name}_text""" for name in field_names)
    return f"""
    SELECT seq, record_key, record_value, record_ts, is_object, {field_columns}
    FROM (SELECT DISTINCT *, coalesce(try(json_type(record_value)) = 'OBJECT', false) AS is_object
          FROM {log_name}) AS r
    LEFT JOIN json_each(CASE WHEN is_object THEN record_value END) AS m ON true
    GROUP BY seq, record_key, record_value, record_ts, is_object"""


LOG_DAY = utc_date(millis("record_ts"))

TOKENS = """
tokens AS (
    SELECT seq, record_key, record_ts, unnest(words) AS word,
           CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos
    FROM (SELECT *, string_split(rtrim(lower(record_value), ' '), ' ') AS words
          FROM text_lines WHERE record_value = '' OR rtrim(record_value, ' ') <> ''))"""

CHOICES = """
screened_lines AS (
    SELECT *,
           split_part(lower(record_value), ',', 1) AS user_name,
           split_part(lower(record_value), ',', 2) AS color,
           CASE WHEN record_value IS NULL THEN 'null_value'
                WHEN NOT contains(record_value, ',') THEN 'no_comma'
                WHEN NOT contains(rtrim(record_value, ','), ',') THEN 'missing_field'
                WHEN color NOT IN ('red', 'green', 'blue') THEN 'color_not_allowed'
           END AS reason
    FROM color_lines),
choices AS (
    SELECT seq, record_ts, user_name, color,
           lag(color) OVER (PARTITION BY user_name ORDER BY seq) AS previous_color
    FROM screened_lines WHERE reason IS NULL)"""

TRANSACTIONS = f"""
payloads AS ({json_members("bank_transactions", "name", "amount", "time")}),
screened_transactions AS (
    SELECT *, name_text AS name, {money("amount_text")} AS amount,
           {instant_ms("time_text")} AS stated_ms,
           CASE WHEN record_value IS NULL THEN 'null_value'
                WHEN NOT is_object THEN 'malformed_json'
                WHEN name_type IS NULL OR name = '' THEN 'no_name'
                WHEN name IS NULL THEN 'bad_name'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN time_text IS NULL THEN 'missing_time'
           END AS reason
    FROM payloads),
transactions AS (
    SELECT seq, record_key, record_ts, name, amount, amount_text,
           coalesce(stated_ms, {millis("record_ts")}) AS time_ms,
           stated_ms IS NOT NULL AS time_valid
    FROM screened_transactions WHERE reason IS NULL),
accounts AS (
    SELECT name, count(*) AS n, sum(amount) AS total, greatest(max(time_ms), 0) AS time_ms
    FROM transactions GROUP BY name)"""

PAYMENTS = f"""
first_sends AS (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS sends FROM payment_sends
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq) = 1),
payments AS (
    SELECT payment_id, customer_name, {cents("amount")} AS amount, {millis("paid_at")} AS paid_ms
    FROM first_sends
    WHERE customer_name IS NOT NULL AND isfinite(first_sends.amount) AND paid_at IS NOT NULL)"""
