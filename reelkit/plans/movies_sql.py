"""Reference SQL for the catalogue queries, in the DuckDB dialect, over a view
``movies`` holding the raw table. Tests run these and compare them with the
Spark queries of ``reelkit.plans.movies``.

Dialect notes: integer year is ``trunc`` then cast (a plain cast rounds);
``trim(x, ' ')`` strips only U+0020; means are rounded half away from zero on
a decimal so that both engines decide ties on the same value.
"""

CLEANED = """
cleaned AS (
  SELECT movie_id, title,
         coalesce(original_title, 'Unknown') AS original_title,
         CAST(trunc(year) AS INTEGER) AS year,
         rating_score, rating_count, collect_count,
         coalesce(genres, 'Unknown') AS genres,
         coalesce(countries, 'Unknown') AS countries,
         coalesce(directors, 'Unknown') AS directors,
         coalesce(summary, 'No summary') AS summary
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL
    AND year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
    AND rating_count IS NOT NULL
)"""

GENRE_ROWS = """
genre_rows AS (
  SELECT movie_id, title, year, rating_score, rating_count, collect_count,
         trim(g, ' ') AS genre
  FROM cleaned, unnest(string_split(genres, '/')) AS t(g)
  WHERE genres <> 'Unknown'
)"""

COUNTRY_ROWS = """
country_rows AS (
  SELECT movie_id, title, year, rating_score, rating_count, collect_count,
         trim(c, ' ') AS country
  FROM cleaned, unnest(string_split(countries, '/')) AS t(c)
  WHERE countries <> 'Unknown'
)"""


def _round_mean(col: str, scale: int) -> str:
    return f"CAST(round(CAST(avg({col}) AS DECIMAL(38, 9)), {scale}) AS DOUBLE)"


MEASURES = (f"count(*) AS movie_count, {_round_mean('rating_score', 2)} AS avg_rating, "
            f"{_round_mean('rating_count', 0)} AS avg_rating_count")

MISSING_FLAGS = """
SELECT movie_id,
  movie_id IS NULL AS movie_id_missing,
  (title IS NULL OR title = '') AS title_missing,
  (original_title IS NULL OR original_title = '') AS original_title_missing,
  (year IS NULL OR isnan(year)) AS year_missing,
  (rating_score IS NULL OR isnan(rating_score)) AS rating_score_missing,
  rating_count IS NULL AS rating_count_missing,
  collect_count IS NULL AS collect_count_missing,
  (genres IS NULL OR genres = '') AS genres_missing,
  (countries IS NULL OR countries = '') AS countries_missing,
  (directors IS NULL OR directors = '') AS directors_missing,
  (summary IS NULL OR summary = '') AS summary_missing
FROM movies"""

DROP_INCOMPLETE = """
SELECT * FROM movies
WHERE movie_id IS NOT NULL AND title IS NOT NULL
  AND year IS NOT NULL AND NOT isnan(year)
  AND rating_score IS NOT NULL AND NOT isnan(rating_score)
  AND rating_count IS NOT NULL"""

FILL_DEFAULTS = """
SELECT movie_id, title, coalesce(original_title, 'Unknown') AS original_title, year,
       rating_score, rating_count, collect_count,
       coalesce(genres, 'Unknown') AS genres, coalesce(countries, 'Unknown') AS countries,
       coalesce(directors, 'Unknown') AS directors, coalesce(summary, 'No summary') AS summary
FROM movies"""

CAST_YEAR = """
SELECT movie_id, title, original_title,
       CASE WHEN isnan(year) THEN NULL ELSE TRY_CAST(trunc(year) AS INTEGER) END AS year,
       rating_score, rating_count, collect_count, genres, countries, directors, summary
FROM movies"""

CLEANING_AUDIT = f"""
WITH {CLEANED.strip()}
SELECT CAST((SELECT count(*) FROM movies) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM cleaned) AS BIGINT) AS rows_after,
       CAST((SELECT count(*) FROM movies) - (SELECT count(*) FROM cleaned) AS BIGINT)
         AS rows_removed"""

EXCLUDE_PLACEHOLDER = f"""
WITH {CLEANED.strip()}
SELECT * FROM cleaned WHERE genres <> 'Unknown'"""

YEAR_RANGE_FILTER = f"""
WITH {CLEANED.strip()}
SELECT * FROM cleaned WHERE year BETWEEN 1900 AND 2030"""

EXPLODE_GENRES = f"""
WITH {CLEANED.strip()}, {GENRE_ROWS.strip()}
SELECT * FROM genre_rows"""

EXPLODE_COUNTRIES = f"""
WITH {CLEANED.strip()}, {COUNTRY_ROWS.strip()}
SELECT * FROM country_rows"""

GENRE_SUMMARY = f"""
WITH {CLEANED.strip()}, {GENRE_ROWS.strip()}
SELECT genre, {MEASURES}
FROM genre_rows GROUP BY genre HAVING count(*) >= 5"""

GENRE_TOP15 = f"""
WITH {CLEANED.strip()}, {GENRE_ROWS.strip()},
summary AS (SELECT genre, {MEASURES}
            FROM genre_rows GROUP BY genre HAVING count(*) >= 5)
SELECT * FROM summary
ORDER BY avg_rating DESC, movie_count DESC, genre COLLATE "C" ASC
LIMIT 15"""

POPULAR_TOP10 = f"""
WITH {CLEANED.strip()}
SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres
FROM cleaned ORDER BY rating_count DESC, movie_id ASC LIMIT 10"""

YEARLY_TREND = f"""
WITH {CLEANED.strip()}
SELECT year, {MEASURES}
FROM cleaned WHERE year BETWEEN 1900 AND 2030
GROUP BY year HAVING count(*) >= 3 ORDER BY year"""

GENRE_YEAR_TREND = f"""
WITH {CLEANED.strip()}, {GENRE_ROWS.strip()}
SELECT genre, year, {MEASURES}
FROM genre_rows WHERE year BETWEEN 1900 AND 2030
GROUP BY genre, year HAVING count(*) >= 3"""

COUNTRY_SUMMARY = f"""
WITH {CLEANED.strip()}, {COUNTRY_ROWS.strip()}
SELECT country, {MEASURES}
FROM country_rows GROUP BY country HAVING count(*) >= 5"""

_RANKED_COUNTRIES = f"""
WITH {CLEANED.strip()}, {COUNTRY_ROWS.strip()},
ranked AS (
  SELECT country,
         CAST(row_number() OVER (PARTITION BY country
              ORDER BY rating_score DESC, rating_count DESC, movie_id ASC) AS INTEGER)
           AS rank_in_country,
         movie_id, title, year, rating_score, rating_count
  FROM country_rows)"""

COUNTRY_RANK = f"""{_RANKED_COUNTRIES}
SELECT * FROM ranked"""

COUNTRY_TOP3 = f"""{_RANKED_COUNTRIES}
SELECT * FROM ranked WHERE rank_in_country <= 3
ORDER BY country COLLATE "C", rank_in_country"""

TOP_MOVIES_PER_GENRE = f"""
WITH {CLEANED.strip()}, {GENRE_ROWS.strip()},
ranked AS (
  SELECT genre,
         CAST(row_number() OVER (PARTITION BY genre
              ORDER BY rating_score DESC, rating_count DESC, movie_id ASC) AS INTEGER)
           AS rank_in_genre,
         movie_id, title, year, rating_score, rating_count
  FROM genre_rows)
SELECT * FROM ranked WHERE rank_in_genre <= 3"""

GENRE_COUNTRY_COUNTS = f"""
WITH {CLEANED.strip()},
pairs AS (
  SELECT movie_id, trim(g, ' ') AS genre, trim(c, ' ') AS country
  FROM cleaned, unnest(string_split(genres, '/')) AS t(g),
       unnest(string_split(countries, '/')) AS u(c)
  WHERE genres <> 'Unknown' AND countries <> 'Unknown')
SELECT genre, country, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS films
FROM pairs GROUP BY genre, country"""

DUPLICATE_MOVIE_IDS = """
WITH versions AS (
  SELECT movie_id, count(*) AS copies
  FROM movies WHERE movie_id IS NOT NULL
  GROUP BY movie_id, title, original_title, year, rating_score, rating_count,
           collect_count, genres, countries, directors, summary)
SELECT movie_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM versions GROUP BY movie_id HAVING sum(copies) >= 2"""

MISSING_PROFILE = f"""
WITH {CLEANED.strip()},
stages AS (
  SELECT 'raw' AS stage, * REPLACE (CAST(year AS DOUBLE) AS year) FROM movies
  UNION ALL
  SELECT 'cleaned' AS stage, * REPLACE (CAST(year AS DOUBLE) AS year) FROM cleaned),
counts AS (
  SELECT stage, count(*) AS total,
    count(*) FILTER (WHERE movie_id IS NULL) AS movie_id,
    count(*) FILTER (WHERE title IS NULL OR title = '') AS title,
    count(*) FILTER (WHERE original_title IS NULL OR original_title = '') AS original_title,
    count(*) FILTER (WHERE year IS NULL OR isnan(year)) AS year,
    count(*) FILTER (WHERE rating_score IS NULL OR isnan(rating_score)) AS rating_score,
    count(*) FILTER (WHERE rating_count IS NULL) AS rating_count,
    count(*) FILTER (WHERE collect_count IS NULL) AS collect_count,
    count(*) FILTER (WHERE genres IS NULL OR genres = '') AS genres,
    count(*) FILTER (WHERE countries IS NULL OR countries = '') AS countries,
    count(*) FILTER (WHERE directors IS NULL OR directors = '') AS directors,
    count(*) FILTER (WHERE summary IS NULL OR summary = '') AS summary
  FROM stages GROUP BY stage)
SELECT stage, column_name, CAST(missing AS BIGINT) AS missing, CAST(total AS BIGINT) AS total,
       missing / total AS ratio
FROM counts UNPIVOT (missing FOR column_name IN
  (movie_id, title, original_title, year, rating_score, rating_count, collect_count,
   genres, countries, directors, summary))
WHERE total > 0"""

_STAGES_NUMERIC = f"""
WITH {CLEANED.strip()},
stages AS (
  SELECT 'raw' AS stage, year, rating_score, CAST(rating_count AS DOUBLE) AS rating_count,
         CAST(collect_count AS DOUBLE) AS collect_count FROM movies
  UNION ALL
  SELECT 'cleaned', CAST(year AS DOUBLE), rating_score, CAST(rating_count AS DOUBLE),
         CAST(collect_count AS DOUBLE) FROM cleaned)"""


def _summary_part(col: str) -> str:
    # DuckDB's min/max order NaN above every number, as Spark does.
    return (f"SELECT stage, '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS n, "
            f"avg({col}) AS mean, stddev_samp({col}) AS stddev, min({col}) AS min, "
            f"max({col}) AS max FROM stages GROUP BY stage")


NUMERIC_SUMMARY = _STAGES_NUMERIC + "\n" + "\nUNION ALL\n".join(
    _summary_part(c) for c in ("year", "rating_score", "rating_count", "collect_count"))

NUMERIC_MOMENTS = _STAGES_NUMERIC + """
SELECT stage,
  avg(year) AS year_mean, avg(rating_score) AS rating_score_mean,
  avg(rating_count) AS rating_count_mean, avg(collect_count) AS collect_count_mean,
  stddev_samp(year) AS year_stddev, stddev_samp(rating_score) AS rating_score_stddev,
  stddev_samp(rating_count) AS rating_count_stddev,
  stddev_samp(collect_count) AS collect_count_stddev
FROM stages GROUP BY stage"""

CLEAN_MOVIES = f"""
WITH {CLEANED.strip()}
SELECT * FROM cleaned"""

PROJECT_COLUMNS = f"""
WITH {CLEANED.strip()}
SELECT movie_id, title AS film, year, rating_score AS score, rating_count AS ratings,
       collect_count AS collections
FROM cleaned"""

SPLIT_TAGS = """
SELECT movie_id, genres, string_split(genres, '/') AS pieces FROM movies"""

TRIM_TAGS = f"""
WITH {CLEANED.strip()}
SELECT movie_id, p AS piece, trim(p, ' ') AS genre
FROM cleaned, unnest(string_split(genres, '/')) AS t(p)
WHERE genres <> 'Unknown'"""

SORTED_REPORT = f"""
WITH {CLEANED.strip()}
SELECT * FROM cleaned
ORDER BY year DESC, rating_score DESC, movie_id ASC, rating_count DESC,
         collect_count DESC NULLS LAST, title, original_title, genres, countries,
         directors, summary"""

DIRECTOR_SUMMARY = f"""
WITH {CLEANED.strip()},
director_rows AS (
  SELECT rating_score, rating_count, trim(d, ' ') AS director
  FROM cleaned, unnest(string_split(directors, '/')) AS t(d)
  WHERE directors <> 'Unknown')
SELECT director, {MEASURES}
FROM director_rows GROUP BY director HAVING count(*) >= 3"""

RATING_HISTOGRAM = f"""
WITH {CLEANED.strip()}, {GENRE_ROWS.strip()}
SELECT genre,
       CAST(floor(CAST(rating_score AS DECIMAL(20, 10)) / 0.5) * 0.5 AS DOUBLE) AS band_start,
       CAST(count(*) AS BIGINT) AS rows
FROM genre_rows GROUP BY 1, 2"""

WEIGHTED_TOP250 = f"""
WITH {CLEANED.strip()},
films AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY rating_count DESC,
                             rating_score DESC, year DESC, title DESC) = 1),
rated AS (SELECT * FROM films WHERE rating_score <> 0),
overall AS (SELECT avg(rating_score) AS c, avg(rating_count) AS m FROM rated),
scored AS (
  SELECT movie_id, title, year, rating_score, rating_count,
         CASE WHEN rating_count + m = 0 THEN c
              ELSE (rating_count * rating_score + m * c) / (rating_count + m) END AS weighted_score
  FROM rated, overall)
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC, rating_count DESC, movie_id) AS INT)
         AS rank, *
FROM scored
QUALIFY rank <= 250"""
