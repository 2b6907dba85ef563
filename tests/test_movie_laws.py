"""Catalogue queries without a fixed answer, checked against their laws and
brute-force versions computed in DuckDB."""

from collections import Counter

import pytest
from helpers import duck

from reelkit.plans import catalogue_jobs, movies, movies_sql, sql_views
from reelkit.sources.tables import read_table


def test_preview_rows_are_cut_input_rows(spark, odd):
    rows = movies.preview(spark, odd).collect()
    assert len(rows) == 5
    raw = read_table(spark, odd, "movies").collect()
    cut = Counter(tuple(v[:40] if isinstance(v, str) else v for v in r) for r in raw)
    for r in rows:
        key = tuple(r)
        matches = [k for k in cut if all(
            (a == b) or (a != a and b != b) for a, b in zip(k, key))]
        assert matches, key
    assert all(len(v) <= 40 for r in rows for v in r if isinstance(v, str))


def test_movie_dedup_keeps_one_highest_count_row_per_id(spark, odd):
    got = movies.movie_dedup(spark, odd).collect()
    ids = [r.movie_id for r in got]
    assert len(ids) == len(set(ids))
    con = duck(odd)
    best = dict(con.execute(f"WITH {movies_sql.CLEANED.strip()} "
                            "SELECT movie_id, max(rating_count) FROM cleaned GROUP BY 1").fetchall())
    assert set(ids) == set(best)
    cleaned = {tuple(r) for r in con.execute(
        f"WITH {movies_sql.CLEANED.strip()} SELECT * FROM cleaned").fetchall()}
    for r in got:
        assert r.rating_count == best[r.movie_id]
        assert tuple(r) in cleaned


def test_rating_quantiles_within_rank_error(spark, odd):
    con = duck(odd)
    values = {}
    for g, s in con.execute(f"WITH {movies_sql.CLEANED.strip()}, {movies_sql.GENRE_ROWS.strip()} "
                            "SELECT genre, rating_score FROM genre_rows").fetchall():
        values.setdefault(g, []).append(s)
    got = movies.approx_rating_quantiles(spark, odd).collect()
    assert {r.genre for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.genre])
        assert r.n == len(xs)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i for i, x in enumerate(xs) if x == est]
            assert positions
            assert min(abs(p - q * len(xs)) for p in positions) <= max(1, 0.01 * len(xs)) + 1


def test_distinct_movies_per_country_within_bounds(spark, odd):
    exact = dict(duck(odd).execute(
        f"WITH {movies_sql.CLEANED.strip()}, {movies_sql.COUNTRY_ROWS.strip()} "
        "SELECT country, count(DISTINCT movie_id) FROM country_rows GROUP BY 1").fetchall())
    got = {r.country: r.distinct_movies
           for r in movies.approx_distinct_movies_per_country(spark, odd).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= (2 if n < 40 else 0.05 * n)


def test_films_above_the_mean_of_their_year(spark):
    rows = [(1, 2000, 6.0, "A/B"), (2, 2000, 8.0, "A"), (3, 2000, 7.0, "B"), (4, 2001, 5.0, "A")]
    films = spark.createDataFrame(rows, "movie_id long, year int, rating_score double,"
                                        " countries string").selectExpr(
        "*", "'t' title", "'t' original_title", "1L rating_count", "1L collect_count",
        "'g' genres", "'d' directors", "'s' summary")
    got = sql_views.films_above_year_mean(films).collect()
    assert sorted(map(tuple, got)) == [("A", 3, 1), ("B", 2, 0)]


def test_histogram_bands_of_any_width(spark, tmp_path):
    film = spark.createDataFrame([(1, 2000.0, 0.3, 9)], (
        "movie_id long, year double, rating_score double, rating_count long")).selectExpr(
        "*", "'t' title", "'t' original_title", "1L collect_count", "'g' genres", "'c' countries",
        "'d' directors", "'s' summary")
    film.write.parquet(str(tmp_path / "movies.parquet"))
    assert movies.rating_histogram(spark, str(tmp_path), 0.1).first()["band_start"] == 0.3


def test_report_csv_sink_round_trip(spark, odd, tmp_path):
    back = catalogue_jobs.report_csv_sink(spark, odd, str(tmp_path / "r")).collect()
    want = movies.genre_top15(spark, odd).collect()
    # CSV writes null as an empty field and '' as "", which a reader sees alike.
    assert [r.genre for r in back] == [r.genre or None for r in want]
    assert [r.avg_rating for r in back] == [f"{r.avg_rating:.4f}" for r in want]


def test_missing_report_formats_percentages(spark, odd):
    rows = movies.missing_report(spark, odd).collect()
    for r in rows:
        assert r.share == f"{100 * r.missing / r.total:.2f}%"
