"""DuckDB reference queries that define the expected results of the account plans."""

from tallyflow.plans.common_sql import (
    CHOICES,
    TRANSACTIONS,
    as_double,
    floor_to,
    utc_date,
)

TOP_ACCOUNTS = f"""
WITH {TRANSACTIONS}
SELECT CAST(row_number() OVER (ORDER BY total DESC, name) AS INTEGER) AS place, name, n,
       {as_double("total")} AS balance
FROM accounts QUALIFY place <= 100"""

DAILY_STATEMENTS = f"""
WITH {TRANSACTIONS}
SELECT name, {utc_date("time_ms")} AS event_day, count(*) AS n,
       {as_double("sum(greatest(amount, 0))")} AS deposits,
       {as_double("sum(greatest(-amount, 0))")} AS withdrawals,
       {as_double("sum(sum(amount)) OVER (PARTITION BY name ORDER BY event_day)")}
           AS closing_balance
FROM transactions GROUP BY name, event_day"""

LATE_TRANSACTIONS = f"""
WITH {TRANSACTIONS}
SELECT seq, name, time_ms, max(time_ms) OVER (PARTITION BY name ORDER BY seq) - time_ms AS late_ms
FROM transactions WHERE time_valid QUALIFY late_ms > 0"""

UNUSUAL_AMOUNTS = f"""
WITH {TRANSACTIONS},
centered AS (
    SELECT seq, name, amount,
           median(CAST(amount AS DECIMAL(32, 8))) OVER (PARTITION BY name) AS center
    FROM transactions QUALIFY count(*) OVER (PARTITION BY name) >= 20),
measured AS (
    SELECT *, median(abs(amount - center)) OVER (PARTITION BY name) AS usual FROM centered)
SELECT seq, name, {as_double("amount")} AS amount, {as_double("center")} AS median_amount,
       {as_double("usual")} AS spread
FROM measured WHERE usual > 0 AND abs(measured.amount - center) > 10 * usual"""

KEY_AUDIT = f"""
WITH {TRANSACTIONS}
SELECT name, count(*) AS n,
       count(*) FILTER (WHERE coalesce(record_key, '') = '') AS unkeyed,
       count(*) FILTER (WHERE record_key NOT IN ('', name)) AS miskeyed,
       count(DISTINCT record_key) FILTER (WHERE record_key NOT IN ('', name)) AS other_keys
FROM transactions GROUP BY name HAVING unkeyed + miskeyed > 0"""

TRANSACTIONS_WITH_PREFERENCE = f"""
WITH {TRANSACTIONS}, {CHOICES},
held AS (
    SELECT DISTINCT user_name, record_ts,
           max(seq) OVER (PARTITION BY user_name ORDER BY record_ts) AS choice_seq
    FROM choices)
SELECT t.seq, name, {as_double("t.amount")} AS amount, color, choice_seq
FROM transactions AS t
ASOF LEFT JOIN held ON held.user_name = lower(name) AND held.record_ts <= t.record_ts
LEFT JOIN choices ON choices.seq = choice_seq"""

HOURLY_TOTALS = f"""
WITH {TRANSACTIONS}
SELECT name, {floor_to("time_ms", 3_600_000)} AS hour_ms, count(*) AS n,
       {as_double("sum(amount)")} AS total
FROM transactions GROUP BY name, hour_ms"""

ACCOUNT_SESSIONS = f"""
WITH {TRANSACTIONS},
gaps AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY name ORDER BY time_ms) AS gap
    FROM transactions),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > 1800000) OVER (PARTITION BY name ORDER BY time_ms)
               AS burst
    FROM gaps)
SELECT name, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n,
       {as_double("sum(amount)")} AS total
FROM numbered GROUP BY name, burst"""

OVERDRAFT_ALERTS = f"""
WITH {TRANSACTIONS},
states AS (
    SELECT seq, name, sum(amount) OVER (PARTITION BY name ORDER BY seq) AS total FROM transactions)
SELECT seq, name, CASE WHEN total < 0 THEN 'overdrawn' ELSE 'recovered' END AS alert,
       {as_double("total")} AS balance
FROM states
QUALIFY (total < 0) <> lag(total < 0, 1, false) OVER (PARTITION BY name ORDER BY seq)"""

BALANCES_BY_COLOR = f"""
WITH {TRANSACTIONS}, {CHOICES},
users AS (SELECT user_name, arg_max(color, seq) AS held FROM choices GROUP BY user_name)
SELECT coalesce(held, 'none') AS color, count(*) AS accounts, CAST(sum(n) AS BIGINT) AS n,
       {as_double("sum(total)")} AS balance
FROM accounts LEFT JOIN users ON user_name = lower(name) GROUP BY color"""
