"""DuckDB SQL for the expected results of the word plans."""

from tallyflow.plans.common_sql import LOG_DAY, TOKENS

_COUNT_RECORDS = """
count_records AS (
    SELECT DISTINCT seq, topic, record_key, record_value, try(decode(record_key)) AS key_text,
           CASE WHEN record_key IS NULL THEN 'null_key'
                WHEN key_text IS NULL THEN 'bad_key'
                WHEN record_value IS NULL THEN 'deleted'
                WHEN octet_length(record_value) <> 8 THEN 'bad_value'
                ELSE 'ok'
           END AS outcome,
           CASE WHEN outcome = 'ok' THEN CAST(CAST(record_value AS BIT) AS BIGINT) END AS n
    FROM prior_counts)"""

WORDS_OF_LINES = f"WITH {TOKENS} SELECT seq, pos, record_key, word FROM tokens"

WORD_COUNTS = f"WITH {TOKENS} SELECT word, count(*) AS n FROM tokens GROUP BY word"

PUBLISHED_WORD_COUNTS = (
    f"SELECT *, printf('%016X', n) AS value_hex FROM ({WORD_COUNTS})"
)

TOP_WORDS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS place, word, n
FROM ({WORD_COUNTS}) WHERE word <> '' QUALIFY place <= 100"""

WEEKLY_WORD_UPDATES = f"""
WITH {TOKENS}
SELECT CAST(date_trunc('week', {LOG_DAY}) AS DATE) AS week_start, word,
       CAST(sum(count(*)) OVER (PARTITION BY word ORDER BY week_start) AS BIGINT) AS n
FROM tokens GROUP BY week_start, word"""

WORD_PAIR_COUNTS = f"""
WITH {TOKENS},
pairs AS (
    SELECT word, lead(word) OVER (PARTITION BY seq ORDER BY pos) AS next_word
    FROM tokens WHERE word <> '')
SELECT word, next_word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs WHERE next_word IS NOT NULL GROUP BY word, next_word"""

TRENDING_WORDS = f"""
WITH {TOKENS},
daily AS (
    SELECT {LOG_DAY} AS log_day, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL),
scored AS (
    SELECT d.*, coalesce(b.n, 0) AS n_before, (d.n + 1) / (n_before + 1) AS growth
    FROM daily AS d LEFT JOIN daily AS b ON b.word = d.word AND b.log_day = d.log_day - 1)
SELECT log_day,
       CAST(row_number() OVER (PARTITION BY log_day ORDER BY growth DESC, n DESC, word) AS INTEGER)
           AS place,
       word, n, n_before, growth
FROM scored QUALIFY place <= 10"""

DECODED_COUNT_RECORDS = f"""
WITH {_COUNT_RECORDS}
SELECT seq, topic, outcome, key_text, n,
       CASE WHEN outcome = 'ok' THEN hex(record_key) END AS key_hex,
       CASE WHEN outcome = 'ok' THEN hex(record_value) END AS value_hex
FROM count_records"""

MERGED_WORD_COUNTS = f"""
WITH {_COUNT_RECORDS},
opening AS (
    SELECT key_text AS word, n FROM count_records
    WHERE topic = 'words' AND outcome IN ('ok', 'deleted')
    QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY seq DESC) = 1 AND outcome = 'ok')
SELECT word, coalesce(o.n, 0) + coalesce(c.n, 0) AS n,
       CASE WHEN o.n IS NULL THEN 'inserted' WHEN c.n IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM opening AS o FULL JOIN ({WORD_COUNTS}) AS c USING (word)"""
