"""DuckDB SQL stating the result of the queries whose semantics plain SQL can express.

Tables are registered as views under their own names. Used by the tests to compare
each Spark job with an independent engine.
"""

from __future__ import annotations

# Word tokens, written for DuckDB's regular expressions (same pattern as the Spark job).
_TOKEN = (
    r"[\p{L}\p{Nd}_]+"
    r"|^[^\p{L}\p{Nd}_]+$"
    r"|(?:^[ \t\x0B\f]*)?[^\p{L}\p{Nd}_ \t\x0B\f](?:[^\p{L}\p{Nd}_]*$|[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f])?"
)

_TOKENS = f"""
  SELECT c.line_id, c.file_name, t.word
  FROM corpus_lines AS c,
       unnest(regexp_split_to_array(c.line, '\\r\\n|\\r|\\n')) AS l(pl),
       unnest(regexp_extract_all(l.pl, '{_TOKEN}')) AS t(word)
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY file_name, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS})
      WHERE regexp_matches(word, '[\\p{{L}}\\p{{Nd}}]') GROUP BY word)
ORDER BY n DESC, word LIMIT 30
"""

TOKENIZE_CORPUS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM (
  SELECT line_id,
         flatten(list_transform(regexp_split_to_array(line, '\\r\\n|\\r|\\n'),
                                lambda pl: regexp_extract_all(pl, '{_TOKEN}'))) AS toks
  FROM corpus_lines
)
"""

HEAVY_WORDS_SQL = f"""
WITH counts AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY word)
SELECT word, n FROM counts
WHERE n * 1000 >= (SELECT sum(n) FROM counts)
"""

SITES_VIEW_SQL = """
SELECT row_key,
       decode(arg_max(value, ts) FILTER (WHERE qualifier = 'site')) AS site,
       decode(arg_max(value, ts) FILTER (WHERE qualifier = 'robots')) AS robots
FROM site_cells
WHERE family = 'info'
GROUP BY row_key
"""

LATE_LOG_ROWS_SQL = """
SELECT log_id, any_value(logged_at) AS logged_at, any_value(received_at) AS received_at,
       CAST(floor((epoch_us(any_value(received_at)) - epoch_us(any_value(logged_at))) / 1000000) AS BIGINT)
         AS delay_seconds
FROM search_log
GROUP BY log_id
HAVING any_value(received_at) > any_value(logged_at) + INTERVAL 1 HOUR
"""
