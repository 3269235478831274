"""DuckDB SQL for the expected results of the upsert plans."""

from tallyflow.plans.common_sql import millis

_UPDATES = """
updates AS (
    SELECT *, lag(record_value) OVER in_order AS previous_value,
           lead(seq) OVER in_order IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM color_updates WHERE record_key IS NOT NULL)
    WINDOW in_order AS (PARTITION BY record_key ORDER BY seq))"""

LATEST_VALUES = f"""
WITH {_UPDATES}
SELECT record_key, record_value, seq FROM updates WHERE is_last AND record_value IS NOT NULL"""

GROUP_SIZES = f"""
WITH {_UPDATES}
SELECT record_value AS color, count(*) FILTER (WHERE is_last) AS n
FROM updates WHERE record_value IS NOT NULL GROUP BY record_value"""

COMPACTED_LOG = f"""
WITH {_UPDATES}
SELECT record_key, seq, record_value, {millis("record_ts")} AS record_ms
FROM updates
WHERE is_last AND (
    record_value IS NOT NULL
    OR epoch_us(record_ts) >= (SELECT max(epoch_us(record_ts)) - 86400000000 FROM color_updates))"""

VALUE_HISTORY = f"""
WITH {_UPDATES}
SELECT record_key, seq AS from_seq,
       lead(seq) OVER (PARTITION BY record_key ORDER BY seq) AS to_seq, record_value
FROM updates WHERE record_value IS DISTINCT FROM previous_value
QUALIFY record_value IS NOT NULL"""

NET_CHANGES = f"""
WITH {_UPDATES},
earlier AS (
    SELECT record_key, record_value AS old_value FROM updates
    WHERE epoch_us(record_ts) < epoch_us(TIMESTAMP '2025-03-17')
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key))
SELECT record_key,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN record_value IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_value, record_value AS new_value
FROM updates LEFT JOIN earlier USING (record_key)
WHERE is_last AND old_value IS DISTINCT FROM record_value"""
