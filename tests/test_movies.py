"""Catalogue queries against the DuckDB reference SQL, on the generated tables
and on the copy with nulls, repeated rows and repeated keys."""

import pytest
from helpers import assert_same, duck

from reelkit.plans import movies, movies_sql

CASES = [
    ("missing_flags", movies.missing_flags, movies_sql.MISSING_FLAGS, False),
    ("drop_incomplete", movies.drop_incomplete, movies_sql.DROP_INCOMPLETE, False),
    ("fill_defaults", movies.fill_defaults, movies_sql.FILL_DEFAULTS, False),
    ("cast_year", movies.cast_year, movies_sql.CAST_YEAR, False),
    ("cleaning_audit", movies.cleaning_audit, movies_sql.CLEANING_AUDIT, False),
    ("missing_profile", movies.missing_profile, movies_sql.MISSING_PROFILE, False),
    ("numeric_summary", movies.numeric_summary, movies_sql.NUMERIC_SUMMARY, False),
    ("numeric_moments", movies.numeric_moments, movies_sql.NUMERIC_MOMENTS, False),
    ("exclude_placeholder", movies.exclude_placeholder, movies_sql.EXCLUDE_PLACEHOLDER, False),
    ("year_range_filter", movies.year_range_filter, movies_sql.YEAR_RANGE_FILTER, False),
    ("explode_genres", movies.explode_genres, movies_sql.EXPLODE_GENRES, False),
    ("explode_countries", movies.explode_countries, movies_sql.EXPLODE_COUNTRIES, False),
    ("genre_summary", movies.genre_summary, movies_sql.GENRE_SUMMARY, False),
    ("genre_top15", movies.genre_top15, movies_sql.GENRE_TOP15, True),
    ("popular_top10", movies.popular_top10, movies_sql.POPULAR_TOP10, True),
    ("yearly_trend", movies.yearly_trend, movies_sql.YEARLY_TREND, True),
    ("genre_year_trend", movies.genre_year_trend, movies_sql.GENRE_YEAR_TREND, False),
    ("country_summary", movies.country_summary, movies_sql.COUNTRY_SUMMARY, False),
    ("country_rank", movies.country_rank, movies_sql.COUNTRY_RANK, False),
    ("country_top3", movies.country_top3, movies_sql.COUNTRY_TOP3, True),
    ("top_movies_per_genre", movies.top_movies_per_genre, movies_sql.TOP_MOVIES_PER_GENRE, False),
    ("genre_country_counts", movies.genre_country_counts, movies_sql.GENRE_COUNTRY_COUNTS, False),
    ("duplicate_movie_ids", movies.duplicate_movie_ids, movies_sql.DUPLICATE_MOVIE_IDS, False),
    ("weighted_top250", movies.weighted_top250, movies_sql.WEIGHTED_TOP250, True),
    ("clean_movies", movies.clean_movies, movies_sql.CLEAN_MOVIES, False),
    ("project_columns", movies.project_columns, movies_sql.PROJECT_COLUMNS, False),
    ("split_tags", movies.split_tags, movies_sql.SPLIT_TAGS, False),
    ("trim_tags", movies.trim_tags, movies_sql.TRIM_TAGS, False),
    ("sorted_report", movies.sorted_report, movies_sql.SORTED_REPORT, True),
    ("director_summary", movies.director_summary, movies_sql.DIRECTOR_SUMMARY, False),
    ("rating_histogram", movies.rating_histogram, movies_sql.RATING_HISTOGRAM, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql, ordered):
    assert_same(query(spark, sf001), duck(sf001), sql, ordered=ordered)


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql, ordered):
    assert_same(query(spark, odd), duck(odd), sql, ordered=ordered)
