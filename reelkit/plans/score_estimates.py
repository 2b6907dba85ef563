"""Estimating the score of films that have too few ratings."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.columns import split_tags, trim_spaces
from reelkit.plans.movies import cleaned_movies
from reelkit.session import scratch_dir
from reelkit.sources.reports import write_table

log = logging.getLogger(__name__)

#: Hashed genres, countries, directors and decades that the model tells apart.
TAGS = 1024


def films_with_traits(cleaned: DataFrame) -> DataFrame:
    """Each film once, its most rated row, with its role, its tags and the
    logarithms of its counts."""
    columns = ("rating_count", "rating_score", "collect_count", "year", "genres", "countries",
               "directors")
    films = cleaned.groupBy("movie_id").agg(F.max(F.struct(*columns)).alias("best")).select(
        "movie_id", "best.*")
    tags = [F.transform(split_tags(c), lambda tag, c=c: F.concat(F.lit(f"{c}:"), trim_spaces(tag)))
            for c in ("genres", "countries", "directors")]
    decade = F.array(F.concat(F.lit("decade:"), F.floor(F.col("year") / 10).cast("string")))
    role = (F.when(F.col("rating_score") == 0, "unrated")
            .when(F.col("movie_id") % 5 == 0, "test").otherwise("train"))
    return films.select(
        "movie_id", "rating_score", role.alias("role"),
        F.array_compact(F.concat(*[F.coalesce(t, F.array().cast("array<string>")) for t in tags],
                                 decade)).alias("tags"),
        *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"log_{c}")
          for c in ("rating_count", "collect_count")])


def score_estimate_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn scores by ridge regression on the rated films and estimate those of
    the test films, a fifth of the rated ones, and of the unrated films.

    The model is written to ``model`` and the root mean squared error on the
    test films to ``error`` below ``out``, replacing earlier ones."""
    out = out or scratch_dir(spark, "score_estimates")
    films = spark.read.parquet(write_table(films_with_traits(cleaned_movies(spark, root)),
                                           scratch_dir(spark, "films")))
    train, others = films.where("role = 'train'"), films.where("role <> 'train'")
    if train.isEmpty():
        return others.select("movie_id", "role", "rating_score",
                             F.lit(None).cast("double").alias("estimate"))
    model = Pipeline(stages=[
        HashingTF(numFeatures=TAGS, binary=True, inputCol="tags", outputCol="tag_vector"),
        VectorAssembler(inputCols=["tag_vector", "log_rating_count", "log_collect_count"],
                        outputCol="features"),
        LinearRegression(labelCol="rating_score", regParam=0.01, predictionCol="raw"),
    ]).fit(train)
    model.write().overwrite().save(f"{out}/model")
    estimate = F.least(F.greatest("raw", F.lit(0.0)), F.lit(10.0)).alias("estimate")
    estimated = model.transform(others).select("movie_id", "role", "rating_score", estimate)
    gap = F.col("estimate") - F.col("rating_score")
    write_table(estimated.where("role = 'test'").agg(F.sqrt(F.avg(gap * gap)).alias("rmse")),
                f"{out}/error")
    log.info("rmse=%s", spark.read.parquet(f"{out}/error").first()["rmse"])
    return estimated
