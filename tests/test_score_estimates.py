"""Estimated film scores: roles, bounds, and an error below that of the mean."""

import math

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from reelkit.plans.movies import cleaned_movies
from reelkit.plans.score_estimates import films_with_traits, score_estimate_job


def test_estimates_beat_the_mean_score(spark, tmp_path):
    root = data_dir("sf0.1")
    got = score_estimate_job(spark, root, str(tmp_path / "out")).cache()
    mean = (films_with_traits(cleaned_movies(spark, root)).where("role = 'train'")
            .agg(F.avg("rating_score")).first()[0])
    tested = got.where("role = 'test'").select("rating_score", "estimate").collect()
    error = math.sqrt(sum((r.estimate - r.rating_score) ** 2 for r in tested) / len(tested))
    assert error < math.sqrt(sum((mean - r.rating_score) ** 2 for r in tested) / len(tested))
    assert spark.read.parquet(str(tmp_path / "out" / "error")).first()[0] == pytest.approx(error)


def test_every_test_and_unrated_film_is_estimated_once(spark, odd):
    rows = score_estimate_job(spark, odd).collect()
    ids = {r.movie_id for r in cleaned_movies(spark, odd).select("movie_id").collect()}
    assert len({r.movie_id for r in rows}) == len(rows) and {r.movie_id for r in rows} <= ids
    assert all(0 <= r.estimate <= 10 for r in rows)
    assert all((r.role == "unrated") == (r.rating_score == 0) for r in rows)
