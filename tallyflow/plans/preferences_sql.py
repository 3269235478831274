"""DuckDB SQL for the expected results of the preference plans."""

from tallyflow.plans.common_sql import CHOICES, LOG_DAY

PARSED_PAIRS = f"""
WITH {CHOICES}
SELECT seq, user_name, color FROM screened_lines WHERE contains(rtrim(record_value, ','), ',')"""

ALL_CHOICES = f"WITH {CHOICES} SELECT seq, user_name, color FROM choices"

CURRENT_PREFERENCES = f"""
WITH {CHOICES}
SELECT user_name, arg_max(color, seq) AS color, max(seq) AS seq, count(*) AS choices
FROM choices GROUP BY user_name"""

PREFERENCE_COUNTS = f"""
WITH {CHOICES}
SELECT color, count(*) FILTER (WHERE is_last) AS n
FROM (SELECT color, seq = max(seq) OVER (PARTITION BY user_name) AS is_last FROM choices)
GROUP BY color"""

PUBLISHED_PREFERENCE_COUNTS = f"""
SELECT *, printf('%016X', n) AS value_hex FROM ({PREFERENCE_COUNTS})"""

PREFERENCE_CHANGELOG = f"""
WITH {CHOICES},
changes AS (
    SELECT seq, 1 AS delta, color FROM choices
    UNION ALL
    SELECT seq, -1, previous_color FROM choices WHERE previous_color IS NOT NULL)
SELECT seq, delta, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY seq, delta) AS BIGINT) AS n
FROM changes"""

DAILY_PREFERENCE_COUNTS = f"""
WITH {CHOICES},
dated AS (SELECT *, {LOG_DAY} AS log_day FROM choices),
days AS (SELECT DISTINCT log_day FROM dated),
held AS (
    SELECT days.log_day, user_name, arg_max(color, seq) AS color
    FROM days JOIN dated ON dated.log_day <= days.log_day GROUP BY ALL)
SELECT log_day, color, count(user_name) AS n
FROM (SELECT log_day, unnest(['red', 'green', 'blue']) AS color FROM days)
LEFT JOIN held USING (log_day, color) GROUP BY ALL"""

PREFERENCE_TRANSITIONS = f"""
WITH {CHOICES}
SELECT previous_color AS from_color, color AS to_color, count(*) AS n,
       count(DISTINCT user_name) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_color) AS share
FROM choices WHERE previous_color IS NOT NULL GROUP BY previous_color, color"""

CHOICE_STREAKS = f"""
WITH {CHOICES},
numbered AS (
    SELECT *, count(*) FILTER (WHERE previous_color IS DISTINCT FROM color)
                  OVER (PARTITION BY user_name ORDER BY seq) AS nth
    FROM choices),
runs AS (SELECT user_name, nth, color, count(*) AS n FROM numbered GROUP BY ALL)
SELECT user_name, arg_max(color, nth) AS color, arg_max(n, nth) AS streak, max(n) AS longest,
       count(*) AS streaks
FROM runs GROUP BY user_name"""

COMPACTED_CHOICES = f"""
WITH {CHOICES},
cut AS (SELECT *, {LOG_DAY} >= DATE '2025-03-17' AS is_later FROM choices),
kept AS (
    SELECT seq, user_name, color, seq = max(seq) OVER (PARTITION BY user_name) AS is_current
    FROM cut QUALIFY is_later OR seq = max(seq) OVER (PARTITION BY user_name, is_later))
SELECT *, count(*) FILTER (WHERE is_current) OVER (PARTITION BY color) AS color_n FROM kept"""
