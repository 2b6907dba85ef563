"""Streaming queries: the final table equals the batch query over the whole
input, whatever the arrival order and batching, including a stop and restart
from the checkpoint in the middle of the input."""

import os

import pytest
from helpers import assert_same, duck
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkit.plans import movies_sql, runs_sql, streams, text_sql
from reelkit.sources.tables import JOB_RUN_SCHEMA, MOVIE_SCHEMA, TEXT_LINE_SCHEMA, read_table
from reelkit.streaming import keyed_table, reports


def _split_into_files(spark, root, name, out, order, files=6):
    """Write the table as ``files`` parquet files, rows dealt by ``order``."""
    df = read_table(spark, root, name)
    df = df.withColumn("_part", F.ntile(files).over(Window.orderBy(*order)))
    for i in range(1, files + 1):
        (df.where(F.col("_part") == i).drop("_part").coalesce(1)
           .write.mode("overwrite").parquet(f"{out}/stage/part{i}"))
    return [f"{out}/stage/part{i}" for i in range(1, files + 1)]


def _feed(spark, parts, source, upto):
    """Move the first ``upto`` parts into the streamed folder."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{source}/p{i}-{f}"):
                os.link(f"{p}/{f}", f"{source}/p{i}-{f}")


def _run_in_two_stops(spark, tmp_path, root, name, schema, order, maintain, keys=None):
    """Stream half the files, stop, optionally compact, then stream the rest."""
    parts = _split_into_files(spark, root, name, str(tmp_path), order)
    source = f"{tmp_path}/source/{name}.parquet"
    table, ckpt = f"{tmp_path}/table", f"{tmp_path}/ckpt"
    for upto in (3, len(parts)):
        _feed(spark, parts, source, upto)
        maintain(reports.stream_table(spark, f"{tmp_path}/source", name, schema, 1), table, ckpt)
        if keys and upto == 3:
            assert keyed_table.compact(spark, table, keys) is not None
    return table


def test_genre_summary_stream_equals_batch(spark, odd, tmp_path):
    table = _run_in_two_stops(spark, tmp_path, odd, "movies", MOVIE_SCHEMA,
                              [F.xxhash64("title", "summary", "movie_id")],
                              reports.maintain_genre_summary)
    assert_same(reports.genre_summary_result(spark, table), duck(odd), movies_sql.GENRE_SUMMARY)


def test_word_count_stream_equals_batch(spark, odd, tmp_path):
    table = _run_in_two_stops(spark, tmp_path, odd, "text_lines", TEXT_LINE_SCHEMA,
                              [F.desc("line_no"), "path"], reports.maintain_word_count,
                              keys=["word"])
    assert_same(reports.word_count_result(spark, table), duck(odd), text_sql.WORD_COUNT)


def test_daily_run_stats_stream_in_log_order(spark, odd, tmp_path):
    table = _run_in_two_stops(spark, tmp_path, odd, "job_runs", JOB_RUN_SCHEMA,
                              ["logged_at", "run_id"], reports.maintain_daily_runs)
    assert_same(reports.daily_run_result(spark, table), duck(odd),
                runs_sql.STREAMING_RUN_DAILY_STATS)


def test_latest_runs_stream_in_reverse_order(spark, odd, tmp_path):
    table = _run_in_two_stops(spark, tmp_path, odd, "job_runs", JOB_RUN_SCHEMA,
                              [F.desc("logged_at")], reports.maintain_latest_runs)
    assert_same(reports.latest_run_result(spark, table), duck(odd), runs_sql.RUN_LOG_UPSERT)


@pytest.mark.parametrize("query,sql", [
    (streams.streaming_genre_summary, movies_sql.GENRE_SUMMARY),
    (streams.streaming_word_count, text_sql.WORD_COUNT),
    (streams.streaming_run_daily_stats, runs_sql.STREAMING_RUN_DAILY_STATS),
    (streams.run_log_upsert, runs_sql.RUN_LOG_UPSERT),
])
def test_stream_queries_over_table_folder(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_compaction_is_idempotent_and_preserves_reads(spark, tmp_path):
    path = str(tmp_path / "keyed")
    write = keyed_table.batch_writer(path)
    schema = "word string, n long"
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    write(spark.createDataFrame([("a", 3)], schema), 1)
    before = sorted(keyed_table.read_latest(spark, path, ["word"]).collect())
    assert keyed_table.compact(spark, path, ["word"]) == 1
    assert keyed_table.compact(spark, path, ["word"]) == 1
    assert sorted(keyed_table.read_latest(spark, path, ["word"]).collect()) == before
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    got = sorted(tuple(r) for r in keyed_table.read_latest(spark, path, ["word"]).collect())
    assert got == [("a", 3), ("b", 5), ("c", 1)]


def test_interrupted_snapshot_is_passed_over_and_repaired(spark, tmp_path):
    path = str(tmp_path)
    write = keyed_table.batch_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    write(spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), 1)
    # A snapshot that stopped half way: one row and no success marker.
    half = f"{path}/snapshots/through=1"
    spark.createDataFrame([("a", 1)], "k string, v int").coalesce(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    want = [("a", 1), ("b", 2), ("c", 2)]
    assert sorted(map(tuple, keyed_table.read_latest(spark, path, ["k"]).collect())) == want
    assert keyed_table.compact(spark, path, ["k"]) == 1
    assert spark.read.parquet(half).count() == 3
    assert sorted(map(tuple, keyed_table.read_latest(spark, path, ["k"]).collect())) == want
