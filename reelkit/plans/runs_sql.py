"""Reference SQL for the run-log queries, in the DuckDB dialect, over a view
``job_runs``."""

DISTINCT = """
distinct_runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs)"""

USABLE = """
usable AS (
  SELECT *, CASE WHEN executor_instances = 'local' THEN NULL
                 ELSE TRY_CAST(executor_instances AS INTEGER) END AS workers
  FROM distinct_runs
  WHERE time_seconds IS NOT NULL AND executor_instances IS NOT NULL)"""

CONFIGS = f"""
WITH {DISTINCT.strip()}, {USABLE.strip()},
configs AS (
  SELECT workload, method, workers, avg(time_seconds) AS t
  FROM usable GROUP BY workload, method, workers),
base AS (
  SELECT workload, avg(time_seconds) AS b FROM usable WHERE method = 'Pandas'
  GROUP BY workload),
one AS (
  SELECT workload, method, t AS t1 FROM configs WHERE workers = 1)"""

SPEEDUP_VS_BASELINE = f"""{CONFIGS}
SELECT c.workload, c.method, c.workers, c.t AS time_seconds,
       CASE WHEN c.method = 'Pandas' THEN
              CASE WHEN b.b <> 0 THEN b.b / b.b END
            WHEN c.t <> 0 THEN b.b / c.t END AS speedup
FROM configs c LEFT JOIN base b USING (workload)"""

SCALING_SPEEDUP = f"""{CONFIGS}
SELECT c.workload, c.method, c.workers, c.t AS time_seconds,
       CASE WHEN c.t <> 0 THEN o.t1 / c.t END AS speedup
FROM configs c LEFT JOIN one o USING (workload, method)
WHERE c.workers IS NOT NULL"""

PARALLEL_FRACTION = f"""{CONFIGS},
speeds AS (
  SELECT c.workload, c.method, c.workers,
         CASE WHEN c.t <> 0 THEN o.t1 / c.t END AS s,
         CASE WHEN c.method = 'Pandas' THEN CASE WHEN b.b <> 0 THEN b.b / b.b END
              WHEN c.t <> 0 THEN b.b / c.t END AS bs
  FROM configs c LEFT JOIN one o USING (workload, method) LEFT JOIN base b USING (workload)
  WHERE c.workers > 1)
SELECT workload, method, workers, s AS scaling_speedup,
       CASE WHEN s > 0 THEN least(greatest((1 - 1 / s) / (1 - 1 / workers), 0.0), 1.0) END
         AS scaling_fraction,
       bs AS baseline_speedup,
       CASE WHEN bs > 0 THEN (1 - 1 / bs) / (1 - 1 / workers) END AS baseline_fraction
FROM speeds"""

AMDAHL_SUMMARY = f"""{CONFIGS},
pyspark AS (
  SELECT c.workload, c.method, c.workers, c.t, CASE WHEN c.t <> 0 THEN o.t1 / c.t END AS s
  FROM configs c LEFT JOIN one o USING (workload, method)
  WHERE c.workers IS NOT NULL),
fit AS (
  SELECT workload,
         max(CASE WHEN s > 0 THEN least(greatest((1 - 1 / s) / (1 - 1 / 2), 0.0), 1.0) END) AS f
  FROM pyspark WHERE method = 'PySpark' AND workers = 2 GROUP BY workload)
SELECT p.workload, p.method, p.workers, p.t AS time_seconds,
       CASE WHEN p.method = 'Pandas' THEN 1.0 WHEN p.method = 'PySpark' THEN p.s END
         AS measured_speedup,
       f.f AS parallel_fraction,
       CASE WHEN p.method = 'PySpark' THEN 1 / ((1 - f.f) + f.f / p.workers) END
         AS amdahl_speedup
FROM pyspark p LEFT JOIN fit f USING (workload)"""

RUN_TIME_STATS = f"""
WITH {DISTINCT.strip()}
SELECT workload, method, executor_instances, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE time_seconds IS NULL) AS BIGINT) AS failed,
       avg(time_seconds) AS mean_time, min(time_seconds) AS min_time,
       max(time_seconds) AS max_time, stddev_samp(time_seconds) AS stddev_time
FROM distinct_runs WHERE executor_instances IS NOT NULL
GROUP BY workload, method, executor_instances"""

LATE_RUNS_REPORT = f"""
WITH {DISTINCT.strip()}
SELECT run_id, workload, started_at, logged_at,
       (epoch_us(logged_at) - epoch_us(started_at)) / 1e6 - coalesce(time_seconds, 0)
         AS delay_seconds
FROM distinct_runs
WHERE (epoch_us(logged_at) - epoch_us(started_at)) / 1e6 - coalesce(time_seconds, 0) > 3600"""

RUN_LOG_UPSERT = """
SELECT workload, method, executor_instances,
       arg_max(run_id, (started_at, run_id)) AS run_id,
       arg_max(time_seconds, (started_at, run_id)) AS time_seconds,
       max(started_at) AS started_at
FROM job_runs
WHERE time_seconds IS NOT NULL AND executor_instances IS NOT NULL
GROUP BY workload, method, executor_instances"""

RUN_LOG_INGEST = f"""
WITH {DISTINCT.strip()}
SELECT run_id, workload, method,
       CASE WHEN executor_instances = 'local' THEN NULL
            ELSE TRY_CAST(executor_instances AS INTEGER) END AS workers,
       time_seconds, started_at
FROM distinct_runs
WHERE time_seconds IS NOT NULL AND executor_instances IS NOT NULL"""

STREAMING_RUN_DAILY_STATS = f"""
WITH {DISTINCT.strip()}
SELECT CAST(started_at AS DATE) AS day, method, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE time_seconds IS NULL) AS BIGINT) AS failed,
       avg(time_seconds) AS mean_time
FROM distinct_runs GROUP BY 1, 2"""

TIMING_FILES = """
WITH t AS (
  SELECT workload, method, executor_instances,
         CAST(sum(CAST(round(time_seconds * 10000) AS BIGINT)) AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) AS n
  FROM (SELECT DISTINCT ON (run_id) * FROM job_runs)
  WHERE time_seconds IS NOT NULL AND NOT isnan(time_seconds) AND executor_instances IS NOT NULL
  GROUP BY ALL),
both_methods AS (
  SELECT p.workload, p.executor_instances, p.s, p.n, b.s AS bs, b.n AS bn
  FROM t p JOIN (SELECT workload, CAST(sum(s) AS HUGEINT) AS s, CAST(sum(n) AS HUGEINT) AS n
                 FROM t WHERE method = 'Pandas' GROUP BY workload) b USING (workload)
  WHERE p.method = 'PySpark' AND p.s > 0 AND b.s > 0)
SELECT workload, executor_instances AS file_executors, 'Pandas' AS method,
       '1' AS executor_instances, ((2 * bs + bn) // (2 * bn)) / 10000 AS time_seconds,
       1.0::DOUBLE AS speedup_vs_pandas
FROM both_methods
UNION ALL
SELECT workload, executor_instances, 'PySpark', executor_instances,
       ((2 * s + n) // (2 * n)) / 10000, ((20000 * bs * n + s * bn) // (2 * s * bn)) / 10000
FROM both_methods"""

WORKLOAD_REGRESSIONS = """
WITH r AS (
  SELECT DISTINCT ON (run_id) * FROM scheduled_runs
  WHERE time_seconds IS NOT NULL AND NOT isnan(time_seconds) AND executor_instances IS NOT NULL)
SELECT r.run_id, r.workload, r.method, r.executor_instances, r.started_at, r.time_seconds,
       count(*) AS earlier_runs, median(e.time_seconds) AS median_earlier
FROM r JOIN r e ON e.workload = r.workload AND e.method = r.method
  AND e.executor_instances = r.executor_instances AND e.started_at < r.started_at
GROUP BY ALL HAVING r.time_seconds > 1.5 * median(e.time_seconds)"""
