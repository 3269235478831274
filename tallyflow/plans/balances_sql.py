"""DuckDB reference queries that define the expected results of the balance plans."""

from tallyflow.plans.common_sql import (
    PAYMENTS,
    TRANSACTIONS,
    as_double,
    instant_ms,
    instant_text,
    json_members,
    money,
)

_PRIOR_BALANCES = rf"""
prior AS (
    SELECT seq, record_key AS name, balance_text,
           CASE WHEN regexp_full_match(count_text, '-?(0|[1-9]\d*)')
                THEN TRY_CAST(count_text AS BIGINT) END AS n,
           {money("balance_text")} AS total,
           {instant_ms("time_text")} AS time_ms,
           CASE WHEN record_key IS NULL THEN 'null_key'
                WHEN record_value IS NULL THEN 'deleted'
                WHEN n IS NULL OR total IS NULL OR time_ms IS NULL THEN 'invalid'
                ELSE 'ok'
           END AS outcome
    FROM ({json_members("prior_balances", "count", "balance", "time")}))"""

ACCOUNT_BALANCES = f"""
WITH {TRANSACTIONS} SELECT name, n, {as_double("total")} AS balance, time_ms FROM accounts"""

PUBLISHED_BALANCES = f"""
SELECT name, n, balance, {instant_text("time_ms")} AS time_text, n AS published
FROM ({ACCOUNT_BALANCES})"""

RESTORED_BALANCES = f"""
WITH {TRANSACTIONS}
SELECT name, count(*) AS n, {as_double("sum(amount)")} AS balance,
       greatest(max(time_ms), 0) AS time_ms,
       count(*) FILTER (WHERE epoch_us(record_ts) < epoch_us(TIMESTAMP '2025-03-17')) AS restored_n
FROM transactions GROUP BY name"""

BALANCE_CHANGELOG = f"""
WITH {TRANSACTIONS}
SELECT seq, name, count(*) OVER so_far AS n, {as_double("sum(amount) OVER so_far")} AS balance,
       greatest(max(time_ms) OVER so_far, 0) AS time_ms
FROM transactions WINDOW so_far AS (PARTITION BY name ORDER BY seq)"""

FLOATING_POINT_BALANCES = f"""
WITH {TRANSACTIONS}
SELECT name, count(*) AS n,
       list_reduce(list(CAST(amount_text AS DOUBLE) ORDER BY seq), lambda a, b: a + b) AS balance,
       CASE WHEN reset_seq IS NULL THEN greatest(max(time_ms), 0)
            ELSE max(time_ms) FILTER (WHERE seq >= reset_seq) END AS time_ms
FROM (SELECT *, max(seq) FILTER (WHERE NOT time_valid) OVER (PARTITION BY name) AS reset_seq
      FROM transactions)
GROUP BY name, reset_seq"""

FLOATING_POINT_DRIFT = f"""
SELECT e.*, f.balance AS folded_balance, f.time_ms AS folded_time_ms, f.balance - e.balance AS drift
FROM ({ACCOUNT_BALANCES}) AS e JOIN ({FLOATING_POINT_BALANCES}) AS f USING (name)
WHERE f.balance <> e.balance OR f.time_ms <> e.time_ms"""

BALANCES_FROM_PAYMENTS = f"""
WITH {PAYMENTS}
SELECT customer_name AS name, count(*) AS n,
       {as_double("sum(CAST(printf('%.2f', amount) AS DECIMAL(29, 6)))")} AS balance,
       greatest(max(paid_ms), 0) AS time_ms
FROM payments WHERE customer_name <> '' AND abs(amount) < 1e22 GROUP BY customer_name"""

CHANGELOG_FINDINGS = f"""
WITH {_PRIOR_BALANCES},
steps AS (
    SELECT *, lag(seq) OVER in_order AS previous_seq, lag(n) OVER in_order AS previous_n,
           lag(time_ms) OVER in_order AS previous_ms
    FROM prior WHERE outcome IN ('ok', 'deleted')
    WINDOW in_order AS (PARTITION BY name ORDER BY seq))
SELECT seq, name,
       CASE WHEN n < previous_n THEN 'count_fell'
            WHEN n = previous_n THEN 'count_repeated'
            WHEN n > previous_n + 1 THEN 'count_gap'
            WHEN time_ms < previous_ms THEN 'time_fell'
       END AS finding,
       n, previous_seq, previous_n
FROM steps WHERE finding IS NOT NULL"""

MERGED_BALANCES = f"""
WITH {TRANSACTIONS}, {_PRIOR_BALANCES},
opening AS (
    SELECT * FROM prior WHERE outcome IN ('ok', 'deleted')
    QUALIFY seq = max(seq) OVER (PARTITION BY name) AND outcome = 'ok')
SELECT name, coalesce(o.n, 0) + coalesce(a.n, 0) AS n,
       {as_double("coalesce(o.total, 0) + coalesce(a.total, 0)")} AS balance,
       greatest(o.time_ms, a.time_ms, 0) AS time_ms,
       CASE WHEN o.n IS NULL THEN 'inserted' WHEN a.n IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM opening AS o FULL JOIN accounts AS a USING (name)"""
