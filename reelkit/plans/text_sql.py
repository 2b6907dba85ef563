"""Reference SQL for the text queries, in the DuckDB dialect, over a view
``text_lines``. Tokens are split on the same whitespace set as
``reelkit.functions.columns.WHITESPACE_RUN`` (RE2 syntax here)."""

from reelkit.plans.movies_sql import CLEANED

WHITESPACE = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

TOKENS = f"list_filter(regexp_split_to_array(value, '{WHITESPACE}'), lambda x: x <> '')"

TOKENIZE_LINES = f"""
SELECT path, line_no, {TOKENS} AS tokens FROM text_lines"""

WORDS = f"""
words AS (SELECT path, unnest({TOKENS}) AS word FROM text_lines)"""

WORD_COUNT = f"""
WITH {WORDS.strip()}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word"""

WORD_COUNT_JOB = f"""
WITH {WORDS.strip()}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
ORDER BY n DESC, word ASC LIMIT 10"""

TOP_WORDS_PER_FILE = f"""
WITH {WORDS.strip()},
counts AS (SELECT path, word, count(*) AS n FROM words GROUP BY path, word),
ranked AS (SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY n DESC, word ASC)
                             AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""

TEXT_INDEX = f"""
WITH words AS (
  SELECT path, line_no, unnest({TOKENS}) AS word
  FROM (SELECT DISTINCT ON (path, line_no) * FROM text_lines)),
found AS (SELECT word, path, count(*) AS n, min(line_no) AS first_line FROM words GROUP BY ALL)
SELECT word, path, n, first_line,
       n * ln((SELECT count(DISTINCT path) FROM text_lines)::DOUBLE
              / count(*) OVER (PARTITION BY word)) AS weight
FROM found"""

FILM_MENTIONS = f"""
WITH {CLEANED.strip()},
trimmed AS (SELECT movie_id, trim(title, ' ') AS title FROM cleaned),
titles AS (SELECT title, count(DISTINCT movie_id) AS films FROM trimmed
           WHERE length(title) >= 4 GROUP BY title),
lines AS (SELECT DISTINCT path, line_no, value FROM text_lines)
SELECT title, films, count(*) AS lines, count(DISTINCT path) AS files
FROM titles JOIN lines ON contains(value, title) GROUP BY title, films"""
