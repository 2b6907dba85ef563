"""Queries and jobs over the run log (table ``job_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import runs
from reelkit.session import scratch_dir
from reelkit.sources.reports import write_report, write_table
from reelkit.sources.runlogs import read_timing_files, write_timing_files
from reelkit.sources.tables import read_table


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def speedup_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return runs.speedup_vs_baseline(runs.usable_runs(job_runs(spark, root)))


def scaling_speedup(spark: SparkSession, root: str) -> DataFrame:
    return runs.scaling_speedup(runs.usable_runs(job_runs(spark, root)))


def parallel_fraction(spark: SparkSession, root: str) -> DataFrame:
    return runs.parallel_fraction(runs.usable_runs(job_runs(spark, root)))


def run_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_time_stats(job_runs(spark, root))


def approx_run_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_time_quantiles(job_runs(spark, root), (0.5, 0.95))


def late_runs_report(spark: SparkSession, root: str) -> DataFrame:
    return runs.late_runs(job_runs(spark, root))


def run_log_upsert_batch(spark: SparkSession, root: str) -> DataFrame:
    """The keyed latest-timing table computed over the whole log at once."""
    return runs.latest_runs(job_runs(spark, root))


def workload_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled runs that took over half longer than the median run before them."""
    return runs.regressions(read_table(spark, root, "scheduled_runs"))


# ---------------------------------------------------------------- jobs

def timing_files_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish a timing file for each workload and executor setting under
    ``out`` and return all timings as read back from the files."""
    return read_timing_files(spark, write_timing_files(
        runs.published_timings(job_runs(spark, root)), out or scratch_dir(spark, "timings")))


def amdahl_summary_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the Amdahl summary once, as a table below the checkpoint root,
    and write it as headed CSV files with four-decimal numbers under ``out``
    (a new folder there by default), replacing the previous ones."""
    table = write_table(runs.amdahl_summary(runs.usable_runs(job_runs(spark, root))),
                        scratch_dir(spark, "amdahl_table"))
    summary = spark.read.parquet(table)
    write_report(summary.orderBy("workload", "method", "workers"),
                 out or scratch_dir(spark, "amdahl_summary"), scale=4)
    return summary


def ingest_run_log(log: DataFrame, out: str) -> DataFrame:
    """Split the raw log into a typed, deduplicated run table and a quarantine
    of entries lacking a time or executor setting; write both under ``out``
    (``runs`` and ``quarantine``) and return the run table as written."""
    spark = log.sparkSession
    distinct = runs.distinct_runs(log)
    usable = F.col("time_seconds").isNotNull() & F.col("executor_instances").isNotNull()
    typed = distinct.where(usable).select(
        "run_id", "workload", "method", runs.workers_of().alias("workers"),
        "time_seconds", "started_at")
    write_table(distinct.where(~usable), f"{out}/quarantine")
    write_table(typed, f"{out}/runs")
    return spark.read.parquet(f"{out}/runs")


def run_log_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest_run_log(job_runs(spark, root), out or scratch_dir(spark, "run_log_ingest"))


def main(argv: list[str] | None = None) -> None:
    """``python -m reelkit.plans.runs ingest|amdahl <tables folder> <out>``."""
    import sys

    from reelkit.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3 or args[0] not in ("ingest", "amdahl"):
        raise SystemExit(main.__doc__)
    spark = build_session()
    if args[0] == "ingest":
        run_log_ingest_job(spark, args[1], args[2])
    else:
        amdahl_summary_job(spark, args[1], args[2])


if __name__ == "__main__":
    main()
