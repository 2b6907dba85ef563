"""Streaming queries over a folder of tables: each streams its input table,
maintains its keyed result under a new folder below the checkpoint root, and
returns the result table once all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.session import scratch_dir
from reelkit.sources.tables import JOB_RUN_SCHEMA, MOVIE_SCHEMA, TEXT_LINE_SCHEMA
from reelkit.streaming import reports


def _dirs(spark, name):
    base = scratch_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_genre_summary(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = _dirs(spark, "streaming_genre_summary")
    reports.maintain_genre_summary(
        reports.stream_table(spark, root, "movies", MOVIE_SCHEMA), path, ckpt)
    return reports.genre_summary_result(spark, path)


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = _dirs(spark, "streaming_word_count")
    reports.maintain_word_count(
        reports.stream_table(spark, root, "text_lines", TEXT_LINE_SCHEMA), path, ckpt)
    return reports.word_count_result(spark, path)


def streaming_run_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = _dirs(spark, "streaming_run_daily_stats")
    reports.maintain_daily_runs(
        reports.stream_table(spark, root, "job_runs", JOB_RUN_SCHEMA), path, ckpt)
    return reports.daily_run_result(spark, path)


def run_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = _dirs(spark, "run_log_upsert")
    reports.maintain_latest_runs(
        reports.stream_table(spark, root, "job_runs", JOB_RUN_SCHEMA), path, ckpt)
    return reports.latest_run_result(spark, path)


MAINTAINERS = {
    "genre_summary": ("movies", MOVIE_SCHEMA, reports.maintain_genre_summary, ["genre"]),
    "word_count": ("text_lines", TEXT_LINE_SCHEMA, reports.maintain_word_count, ["word"]),
    "run_daily_stats": ("job_runs", JOB_RUN_SCHEMA, reports.maintain_daily_runs,
                        ["day", "method"]),
    "latest_runs": ("job_runs", JOB_RUN_SCHEMA, reports.maintain_latest_runs,
                    ["workload", "method", "executor_instances"]),
}


def main(argv: list[str] | None = None) -> None:
    """``python -m reelkit.plans.streams <report> <source folder> <table> <checkpoint>
    [--compact]``: process all new input files of the report's table, then
    stop; run it again (or on a schedule) to continue from the checkpoint."""
    import sys

    from reelkit.session import build_session
    from reelkit.streaming.keyed_table import compact
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 4 or args[0] not in MAINTAINERS:
        raise SystemExit(main.__doc__)
    table_name, schema, maintain, keys = MAINTAINERS[args[0]]
    spark = build_session()
    maintain(reports.stream_table(spark, args[1], table_name, schema), args[2], args[3])
    if "--compact" in args[4:]:
        compact(spark, args[2], keys)


if __name__ == "__main__":
    main()
