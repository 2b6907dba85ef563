"""End-to-end catalogue jobs: the analysis job (profile, clean, publish the
cleaned table and the four standard reports) and the genre-summary timing
job.

Run from the command line::

    python -m reelkit.plans.catalogue_jobs analyse <movies.csv|folder> <out> [csv|parquet]
    python -m reelkit.plans.catalogue_jobs time <movies folder> <out> [workload]
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators import cleaning, profiling, ranking, summaries, tags
from reelkit.plans import movies
from reelkit.session import build_session, scratch_dir
from reelkit.sources.csv import read_csv
from reelkit.sources.runlogs import read_run_logs
from reelkit.sources.reports import write_report, write_table
from reelkit.sources.tables import MOVIE_SCHEMA

MOVIE_COLUMNS = [f.name for f in MOVIE_SCHEMA.fields]


def read_movies(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The raw catalogue from parquet or headed multi-line CSV, with the
    declared 11-column schema."""
    if fmt == "csv":
        return read_csv(spark, source, MOVIE_SCHEMA)
    return spark.read.schema(MOVIE_SCHEMA).parquet(source)


def standard_reports(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The four reports over a cleaned catalogue."""
    best_first = [F.desc("rating_score"), F.desc("rating_count"), F.asc("movie_id")]
    genres = tags.explode_genres(cleaned)
    summary = summaries.group_summary(genres, ["genre"], min_rows=5)
    countries = tags.explode_countries(cleaned).select(
        "country", "movie_id", "title", "year", "rating_score", "rating_count")
    top3 = ranking.top_per_group(countries, ["country"], best_first, 3, "rank_in_country")
    return {
        "genre_top15": summaries.top_n(
            summary, [F.desc("avg_rating"), F.desc("movie_count"), F.asc("genre")], 15),
        "popular_top10": summaries.top_n(
            cleaned.select("movie_id", "title", "year", "rating_score", "rating_count",
                           "collect_count", "genres"),
            [F.desc("rating_count"), F.asc("movie_id")], 10),
        "yearly_trend": summaries.trend(cleaned, "year", 1900, 2030, min_rows=3),
        "country_top3": top3.select("country", "rank_in_country", "movie_id", "title", "year",
                                    "rating_score", "rating_count")
                            .orderBy("country", "rank_in_country"),
    }


def analyse_catalogue(raw: DataFrame, out: str) -> DataFrame:
    """Profile, clean and publish a raw catalogue under ``out``.

    Writes, each replacing earlier output: ``profiles/missing``,
    ``profiles/numeric`` and ``profiles/audit`` (CSV), the cleaned table
    ``cleaned`` (parquet) and ``reports/<name>`` (CSV) for the four standard
    reports. Returns the cleaned table as written.

    The raw input is scanned twice: once for all profiles of both stages
    together (a single aggregation) and once to write the cleaned table.
    The reports read the written table.
    """
    spark = raw.sparkSession
    wide = profiling.stage_aggregates(raw, {"raw": lambda r: (F.lit(True), {}),
                                            "cleaned": cleaning.cleaned_stage},
                                      MOVIE_COLUMNS).cache()
    try:
        write_report(profiling.missing_rows(wide, MOVIE_COLUMNS, ["stage"]),
                     f"{out}/profiles/missing", scale=None, single_file=True)
        write_report(profiling.numeric_rows(wide, profiling.NUMERIC_COLUMNS, ["stage"]),
                     f"{out}/profiles/numeric", scale=None, single_file=True)
        totals = wide.select(F.col("stage"), F.col("_total"))
        audit = totals.agg(
            F.sum(F.when(F.col("stage") == "raw", F.col("_total"))).alias("rows_before"),
            F.coalesce(F.sum(F.when(F.col("stage") == "cleaned", F.col("_total"))),
                       F.lit(0)).alias("rows_after"))
        audit = audit.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
        write_report(audit, f"{out}/profiles/audit", single_file=True)
    finally:
        wide.unpersist()
    write_table(cleaning.clean(raw), f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    for name, report in standard_reports(cleaned).items():
        write_report(report, f"{out}/reports/{name}", single_file=True)
    return cleaned


def movie_analysis_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return analyse_catalogue(movies.raw_movies(spark, root),
                             out or scratch_dir(spark, "movie_analysis"))


def time_genre_summary(raw: DataFrame) -> tuple[str, float]:
    """The session's executor setting and the wall-clock seconds of the genre
    summary, run in full without collecting anything."""
    summary = summaries.group_summary(
        tags.explode_genres(cleaning.clean(raw)), ["genre"], min_rows=5)
    start = time.perf_counter()
    summary.write.format("noop").mode("overwrite").save()
    return (raw.sparkSession.conf.get("spark.executor.instances", "local"),
            time.perf_counter() - start)


def record_timing(spark: SparkSession, executors: str, seconds: float, out: str,
                  workload: str) -> DataFrame:
    """Write the timing file ``<out>/<workload>/<executors>.csv``, replacing the
    previous one for this executor setting, and return all timings of the
    workload with their speedup over its one-executor run, null without one."""
    timing = spark.createDataFrame(
        [("PySpark", executors, seconds)],
        "method string, executor_instances string, time_seconds double")
    write_report(timing, f"{out}/{workload}/{executors}.csv", scale=4, single_file=True)
    every = read_run_logs(spark, out).where(F.col("workload") == workload)
    single = F.max(F.when(F.col("workers") == 1, F.col("time_seconds"))).over(
        Window.partitionBy("workload"))
    return every.withColumn("speedup", F.try_divide(single, F.col("time_seconds")))


def genre_timing_job(spark: SparkSession, root: str, out: str | None = None,
                     workload: str = "genre_summary/default") -> DataFrame:
    """Time the genre summary at the session's executor count and record it
    beside earlier timings. Run it once with one executor for the baseline."""
    executors, seconds = time_genre_summary(movies.raw_movies(spark, root))
    return record_timing(spark, executors, seconds, out or scratch_dir(spark, "genre_timing"),
                         workload)


def report_csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the genre top-15 report as headed CSV with four-decimal
    numbers and read the published file back as text columns."""
    path = out or scratch_dir(spark, "report_csv")
    report = standard_reports(movies.cleaned_movies(spark, root))["genre_top15"]
    write_report(report, path, scale=4, single_file=True)
    return spark.read.option("header", True).option("encoding", "UTF-8").csv(path)


def main(argv: list[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    if args[0] == "analyse":
        fmt = args[3] if len(args) > 3 else ("csv" if args[1].endswith(".csv") else "parquet")
        analyse_catalogue(read_movies(spark, args[1], fmt), args[2])
    elif args[0] == "time":
        workload = args[3] if len(args) > 3 else "genre_summary/default"
        record_timing(spark, *time_genre_summary(read_movies(spark, args[1])), args[2], workload)
    else:
        raise SystemExit(__doc__)


if __name__ == "__main__":
    main()
