"""Run-log queries against reference SQL, plus hand-worked speedup cases."""

import random
import statistics

import pytest
from helpers import assert_same, duck
from pyspark.sql import functions as F

from reelkit.operators import runs
from reelkit.plans import runs as plans
from reelkit.plans import runs_sql
from reelkit.sources.runlogs import read_run_logs, read_timing_files, write_timing_files

CASES = [
    ("speedup_vs_baseline", plans.speedup_vs_baseline, runs_sql.SPEEDUP_VS_BASELINE),
    ("scaling_speedup", plans.scaling_speedup, runs_sql.SCALING_SPEEDUP),
    ("parallel_fraction", plans.parallel_fraction, runs_sql.PARALLEL_FRACTION),
    ("amdahl_summary", lambda s, r: plans.amdahl_summary_job(s, r), runs_sql.AMDAHL_SUMMARY),
    ("run_time_stats", plans.run_time_stats, runs_sql.RUN_TIME_STATS),
    ("late_runs_report", plans.late_runs_report, runs_sql.LATE_RUNS_REPORT),
    ("workload_regressions", plans.workload_regressions, runs_sql.WORKLOAD_REGRESSIONS),
    ("timing_files", plans.timing_files_job, runs_sql.TIMING_FILES),
    ("run_log_upsert", plans.run_log_upsert_batch, runs_sql.RUN_LOG_UPSERT),
    ("run_log_ingest", lambda s, r: plans.run_log_ingest_job(s, r), runs_sql.RUN_LOG_INGEST),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_quantiles_within_rank_error(spark, odd):
    con = duck(odd)
    got = plans.approx_run_time_quantiles(spark, odd).collect()
    assert got
    for r in got:
        times = sorted(x[0] for x in con.execute(
            "SELECT time_seconds FROM (SELECT DISTINCT ON (run_id) * FROM job_runs) "
            "WHERE time_seconds IS NOT NULL AND split_part(workload, '/', 1) = ? AND method = ?",
            [r.kind, r.method]).fetchall())
        assert r.n == len(times)
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            positions = [i for i, t in enumerate(times) if t == est]
            assert positions, est
            tol = max(1, 0.01 * len(times))
            assert min(abs(p - q * len(times)) for p in positions) <= tol + 1


def _log(spark, rows):
    return spark.createDataFrame(
        [(i, w, m, e, t) for i, (w, m, e, t) in enumerate(rows)],
        "run_id long, workload string, method string, executor_instances string, "
        "time_seconds double")


def test_worked_speedup_cases(spark):
    # Made-up runs: ordinary, slower with two executors, superlinear, and no
    # one-executor run, each with a baseline run.
    rows = [("ord", "Pandas", "1", 6.0), ("ord", "PySpark", "1", 10.0), ("ord", "PySpark", "2", 6.0),
            ("slow", "Pandas", "1", 2.0), ("slow", "PySpark", "1", 10.0),
            ("slow", "PySpark", "2", 12.5),
            ("sup", "Pandas", "1", 8.0), ("sup", "PySpark", "1", 10.0), ("sup", "PySpark", "2", 4.0),
            ("none", "Pandas", "1", 8.0), ("none", "PySpark", "2", 4.0)]
    usable = runs.usable_runs(_log(spark, rows))
    pf = {r.workload: r for r in runs.parallel_fraction(usable)
          .where("method = 'PySpark'").collect()}
    assert pf["ord"].baseline_speedup == pytest.approx(1.0)
    assert pf["ord"].baseline_fraction == pytest.approx(0.0)
    assert pf["ord"].scaling_speedup == pytest.approx(10 / 6)
    assert pf["ord"].scaling_fraction == pytest.approx(0.8)
    assert pf["slow"].baseline_fraction == pytest.approx(-10.5)
    assert pf["slow"].scaling_fraction == 0.0
    assert pf["sup"].baseline_fraction == pytest.approx(1.0)
    assert pf["sup"].scaling_fraction == 1.0
    assert pf["none"].scaling_speedup is None and pf["none"].scaling_fraction is None
    am = {(r.workload, r.method, r.workers): r for r in runs.amdahl_summary(usable).collect()}
    assert am[("ord", "PySpark", 2)].amdahl_speedup == pytest.approx(1 / (0.2 + 0.4))
    assert am[("slow", "PySpark", 2)].amdahl_speedup == pytest.approx(1.0)
    assert am[("sup", "PySpark", 2)].amdahl_speedup == pytest.approx(2.0)
    assert am[("none", "PySpark", 2)].amdahl_speedup is None
    assert am[("ord", "Pandas", 1)].measured_speedup == 1.0
    assert am[("ord", "Pandas", 1)].parallel_fraction == pytest.approx(0.8)


def test_zero_time_and_local_runs(spark):
    # Made-up runs with a zero time, a 'local' run and a missing executor count.
    rows = [("w", "Pandas", "1", 0.0), ("w", "PySpark", "1", 0.0), ("w", "PySpark", "local", 3.0),
            ("w", "PySpark", None, 3.0), ("w", "PySpark", "2", None)]
    usable = runs.usable_runs(_log(spark, rows))
    sb = {(r.method, r.workers): r.speedup for r in runs.speedup_vs_baseline(usable).collect()}
    assert sb == {("Pandas", 1): None, ("PySpark", 1): None, ("PySpark", None): 0.0}
    ss = {(r.method, r.workers): r.speedup for r in runs.scaling_speedup(usable).collect()}
    assert ss == {("Pandas", 1): None, ("PySpark", 1): None}


def test_ingest_quarantines_entries_without_time_or_executors(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    table = plans.ingest_run_log(plans.job_runs(spark, odd), out)
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    want = duck(odd).execute(
        "SELECT count(*) FROM (SELECT DISTINCT ON (run_id) * FROM job_runs) "
        "WHERE time_seconds IS NULL OR executor_instances IS NULL").fetchone()[0]
    assert len(quarantined) == want > 0
    assert all(r.time_seconds is None or r.executor_instances is None for r in quarantined)
    kept = {r.run_id for r in table.collect()}
    assert kept.isdisjoint({r.run_id for r in quarantined})


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Shanghai"])
def test_utc_date_ignores_session_time_zone(spark, zone):
    import datetime

    from pyspark.sql import functions as F

    from reelkit.functions import utc_date
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1709258400,), (1709333999,)], "s long").select(
            F.timestamp_seconds("s").alias("t"))
        got = [r[0] for r in df.select(utc_date("t", zone)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # 2024-03-01 02:00:00 UTC and 2024-03-01 22:59:59 UTC
    assert got == [datetime.date(2024, 3, 1)] * 2


def test_timing_files_with_and_without_speedup(spark, tmp_path):
    # Made-up timing files in both layouts, one with a quoted comma.
    one, two = tmp_path / "a" / "x" / "2.csv", tmp_path / "b" / "local.csv"
    for path, text in ((one, "method,executor_instances,time_seconds\nPySpark,2,1.5\n"),
                       (two, "method,executor_instances,time_seconds,speedup_vs_pandas\n"
                             "Pandas,1,3.0,1.0\n\"Py,Spark\",local,,\n")):
        path.parent.mkdir(parents=True)
        path.write_text(text)
    got = sorted(map(tuple, read_timing_files(spark, str(tmp_path)).collect()), key=str)
    assert got == [("a/x", "2", "PySpark", "2", 1.5, None), ("b", "local", "Pandas", "1", 3.0, 1.0),
                   ("b", "local", "Py,Spark", "local", None, None)]
    assert read_run_logs(spark, str(tmp_path)).where("workers = 2").count() == 1


def test_published_files_replace_earlier_ones(spark, tmp_path):
    # Made-up runs whose quotients end in a half at the fifth decimal.
    log = _log(spark, [("w", "Pandas", "1", 1.0001), ("w", "Pandas", "1", 1.0002),
                       ("w", "PySpark", "2", 2.0), ("w", "PySpark", "4", 0.0)])
    for _ in range(2):
        write_timing_files(runs.published_timings(log), str(tmp_path))
    assert [p.name for p in tmp_path.rglob("*.csv")] == ["2.csv"]
    assert (tmp_path / "w" / "2.csv").read_text().splitlines() == [
        "method,executor_instances,time_seconds,speedup_vs_pandas",
        "Pandas,1,1.0002,1.0000", "PySpark,2,2.0000,0.5001"]


def test_zero_executors_give_no_fraction(spark):
    row = spark.range(1).select(
        runs.speedup_fraction(F.lit(2.0), F.lit(0)), runs.amdahl_speedup(F.lit(0.5), F.lit(0)))
    assert tuple(row.first()) == (None, None)


@pytest.mark.parametrize("size", [1, 4, 30, 1000])
def test_running_medians_do_not_depend_on_the_blocks(spark, size):
    # Made-up runs: one configuration holds most, many start at one instant, and times repeat.
    rng = random.Random(size)
    rows = [(i, "hot" if i % 5 else None, "m", "2", 600 if i % 3 == 0 else rng.randrange(1200),
             float(rng.choice([rng.randrange(40), 7, 7, 90])), ) for i in range(400)]
    log = spark.createDataFrame(rows, "run_id long, workload string, method string, "
                                "executor_instances string, s long, time_seconds double")
    log = log.withColumn("started_at", F.timestamp_seconds("s")).drop("s")
    want = {}
    for run, workload, _, _, start, seconds in rows:
        earlier = [t for _, w, _, _, s, t in rows if w == workload and s < start]
        if earlier and seconds > 1.5 * statistics.median(earlier):
            want[run] = (len(earlier), statistics.median(earlier))
    got = runs.regressions(log, size=size).collect()
    assert len(got) == len(want)
    assert {r["run_id"]: (r["earlier_runs"], r["median_earlier"]) for r in got} == want
