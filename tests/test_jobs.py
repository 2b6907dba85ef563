"""End-to-end jobs: the catalogue analysis job's outputs, the timing job's
file, and plan shapes that matter at scale."""

import csv
import glob
import os

import pytest
from helpers import assert_same, duck

from reelkit.sources.reports import write_report
from reelkit.plans import catalogue_jobs, movies, movies_sql
from reelkit.plans import runs as run_plans
from reelkit.sources.runlogs import read_run_logs


def _csv_rows(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as fh:
        return list(csv.reader(fh))


def _as_values(row):
    out = []
    for v in row:
        try:
            out.append(round(float(v), 4))
        except ValueError:
            out.append(v)
    return tuple(out)


@pytest.fixture(scope="module")
def analysed(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("analysis"))
    cleaned = catalogue_jobs.movie_analysis_job(spark, odd, out)
    return cleaned, out


def test_analysis_publishes_cleaned_table(analysed, odd):
    cleaned, _ = analysed
    assert_same(cleaned, duck(odd), f"WITH {movies_sql.CLEANED.strip()} SELECT * FROM cleaned")


def test_cleaning_the_output_again_changes_nothing(analysed, odd):
    from reelkit.operators import cleaning
    cleaned, _ = analysed
    again = cleaning.clean(cleaned)
    assert again.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(again).count() == 0


@pytest.mark.parametrize("name,sql", [
    ("genre_top15", movies_sql.GENRE_TOP15),
    ("popular_top10", movies_sql.POPULAR_TOP10),
    ("yearly_trend", movies_sql.YEARLY_TREND),
    ("country_top3", movies_sql.COUNTRY_TOP3),
])
def test_analysis_reports_equal_the_report_queries(analysed, odd, name, sql):
    _, out = analysed
    rows = _csv_rows(f"{out}/reports/{name}")
    header, body = rows[0], rows[1:]
    want = duck(odd).execute(sql).fetchall()
    assert len(body) == len(want)
    for got, exp in zip(body, want):
        assert _as_values(got) == _as_values(["" if v is None else str(v) for v in exp]), header


def test_analysis_profiles(analysed, odd):
    _, out = analysed
    audit = _csv_rows(f"{out}/profiles/audit")
    want = duck(odd).execute(movies_sql.CLEANING_AUDIT).fetchone()
    assert [int(x) for x in audit[1]] == list(want)
    for name, sql in (("missing", movies_sql.MISSING_PROFILE),
                      ("numeric", movies_sql.NUMERIC_SUMMARY)):
        header, *body = _csv_rows(f"{out}/profiles/{name}")
        query = duck(odd).execute(sql)
        names = [d[0] for d in query.description]
        want = {(r["stage"], r["column_name"]): r for r in
                (dict(zip(names, row)) for row in query.fetchall())}
        assert len(body) == len(want)
        for row in (dict(zip(header, r)) for r in body):
            exact = want[row.pop("stage"), row.pop("column_name")]
            for column, value in row.items():
                assert float(value) == pytest.approx(float(exact[column]), nan_ok=True)


def test_reports_survive_a_standard_csv_reader(spark, tmp_path):
    title = 'Say "hi", now\nand then'
    write_report(spark.createDataFrame([(title, 1.5)], "a string, b double"),
                 str(tmp_path / "r"), single_file=True)
    assert _csv_rows(str(tmp_path / "r")) == [["a", "b"], [title, "1.5000"]]


def test_timing_job_adds_to_earlier_timings(spark, sf001, tmp_path):
    catalogue_jobs.record_timing(spark, "1", 100.0, str(tmp_path), "genre/run-1")
    got = catalogue_jobs.genre_timing_job(spark, sf001, str(tmp_path), "genre/run-1").collect()
    assert len(got) == 2 and {r.workload for r in got} == {"genre/run-1"}
    assert all(r.speedup == pytest.approx(100 / r.time_seconds) for r in got)


def test_amdahl_job_writes_four_decimal_report(spark, sf001, tmp_path):
    run_plans.amdahl_summary_job(spark, sf001, str(tmp_path / "amdahl"))
    rows = _csv_rows(str(tmp_path / "amdahl"))
    assert rows[0] == ["workload", "method", "workers", "time_seconds", "measured_speedup",
                       "parallel_fraction", "amdahl_speedup"]
    for r in rows[1:]:
        for v in r[3:]:
            assert v == "" or len(v.split(".")[1]) == 4


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = movies.genre_summary(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(title), IsNotNull(year)" in plan
    assert "summary" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_per_group_limits_before_the_shuffle(spark, sf001):
    plan = movies.country_top3(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_top_n_is_a_take_ordered(spark, sf001):
    plan = movies.popular_top10(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "PythonUDF")


def _jvm_only_queries():
    from reelkit.plans import runs as r
    from reelkit.plans import text as t
    skip = {"raw_movies", "cleaned_movies", "movie_profiles", "preview"}
    out = [(n, f) for n, f in vars(movies).items()
           if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") ==
           movies.__name__ and n not in skip]
    out += [("word_count", t.word_count), ("top_words_per_file", t.top_words_per_file),
            ("tokenize_lines", t.tokenize_lines), ("approx_distinct_words",
                                                   t.approx_distinct_words),
            ("speedup_vs_baseline", r.speedup_vs_baseline), ("parallel_fraction",
                                                             r.parallel_fraction),
            ("run_time_stats", r.run_time_stats), ("late_runs_report", r.late_runs_report)]
    return out


@pytest.mark.parametrize("name,query", _jvm_only_queries(), ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_in_relational_queries(spark, sf001, name, query):
    df = query(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("query", [movies.missing_profile, movies.numeric_summary,
                                   movies.numeric_moments, movies.cleaning_audit])
def test_each_profile_scans_the_table_once(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1
