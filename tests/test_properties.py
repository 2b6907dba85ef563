"""Property tests on generated inputs: cleaning laws, audit arithmetic,
partitioning independence, and the distributed per-group numbering against a
plain window numbering on skewed, tie-heavy groups."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkit.operators import cleaning, profiling, ranking, summaries, tags
from reelkit.sources.tables import MOVIE_SCHEMA

SETTINGS = dict(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.sampled_from(["", " ", "剧情", "剧情/喜剧", "Unknown", "Unknown/喜剧",
                                             "剧情/", "剧情 / 剧情", "美国", "美国 / 法国 "]))
number = st.one_of(st.none(), st.sampled_from([0.0, 1994.75, 2030.5, 1899.0, float("nan"), 7.5]))
count = st.one_of(st.none(), st.integers(0, 10))
movie = st.tuples(st.one_of(st.none(), st.integers(1, 6)), text, text, number, number,
                  count, count, text, text, text, text)


def _movies(spark, rows):
    return spark.createDataFrame(rows, MOVIE_SCHEMA)


@settings(**SETTINGS)
@given(st.lists(movie, min_size=0, max_size=25))
def test_cleaning_is_idempotent_and_audit_adds_up(spark, rows):
    raw = _movies(spark, rows)
    cleaned = cleaning.clean(raw)
    once = cleaned.collect()
    twice = cleaning.clean(cleaned).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(once, key=key) == sorted(twice, key=key)
    audit = profiling.cleaning_audit(raw, cleaning.complete_row(raw)).first()
    assert audit.rows_before == len(rows)
    assert audit.rows_after == len(once)
    assert audit.rows_before == audit.rows_after + audit.rows_removed
    for r in once:
        assert r.title is not None and r.year is not None
        assert r.rating_score is not None and not math.isnan(r.rating_score)


@settings(**SETTINGS)
@given(st.lists(movie, min_size=1, max_size=25), st.integers(1, 5))
def test_genre_summary_does_not_depend_on_partitioning(spark, rows, parts):
    raw = _movies(spark, rows)

    def summary(df):
        genres = tags.explode_genres(cleaning.clean(df))
        return sorted(summaries.group_summary(genres, ["genre"], min_rows=1).collect())
    assert summary(raw) == summary(raw.repartition(parts))


group_row = st.tuples(st.sampled_from(["hot"] * 6 + ["a", "b", None]),
                      st.integers(0, 3), st.integers(0, 2))


@settings(**SETTINGS)
@given(st.lists(group_row, min_size=0, max_size=60), st.integers(1, 6))
def test_distributed_numbering_equals_window_numbering(spark, rows, parts):
    df = spark.createDataFrame([(g, s, c, i) for i, (g, s, c) in enumerate(rows)],
                               "g string, s int, c int, i long").repartition(parts)
    order = [F.desc("s"), F.asc("c")]
    got = ranking.rank_within(df, ["g"], order, "r").collect()
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))) \
             .collect()
    # Rows tied on (s, c) may swap numbers, so compare each group's numbered
    # sort keys, and check every row kept exactly once.
    assert sorted((r.g or "", r.r, r.s, r.c) for r in got) == \
        sorted((r.g or "", r.r, r.s, r.c) for r in want)
    assert sorted(r.i for r in got) == list(range(len(rows)))


def test_deep_ranks_are_numbered_in_many_tasks(spark):
    rows = [("hot" if i % 4 else "cold", i % 7, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, s int, i long").repartition(5)
    order = [F.desc("s"), F.asc("i")]
    got = ranking.rank_within(df, ["g"], order, "r").where("r <= 120")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.where("r <= 120").collect()))
    # No window numbers whole groups.
    assert "row_number()" not in got._jdf.queryExecution().sparkPlan().toString()
