"""The catalogue for questions in SQL: the cleaned table and its genre and
country rows as session views. Catalyst inlines the views, so a statement over
them is planned like the DataFrame queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import tags
from reelkit.plans import movies

ABOVE_YEAR_MEAN = """
SELECT country, count(*) AS films, count_if(score > year_mean) AS above_year_mean
FROM movie_countries
JOIN (SELECT year AS mean_of, avg(CAST(rating_score AS DECIMAL(30, 10))) AS year_mean
      FROM cleaned_movies GROUP BY year) ON year = mean_of,
LATERAL (SELECT CAST(rating_score AS DECIMAL(30, 10)) AS score)
GROUP BY country"""


def register_views(cleaned: DataFrame) -> None:
    """Register ``cleaned_movies``, ``movie_genres`` and ``movie_countries``."""
    cleaned.createOrReplaceTempView("cleaned_movies")
    tags.explode_genres(cleaned).createOrReplaceTempView("movie_genres")
    tags.explode_countries(cleaned).createOrReplaceTempView("movie_countries")


def films_above_year_mean(cleaned: DataFrame) -> DataFrame:
    """Per country, its film rows and how many of them score above the mean of
    all film rows released in the same year."""
    register_views(cleaned)
    return cleaned.sparkSession.sql(ABOVE_YEAR_MEAN)


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    return films_above_year_mean(movies.cleaned_movies(spark, root))
