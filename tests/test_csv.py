"""Splitting CSV files with line breaks inside fields, against the one-task reader."""

import random

import pytest
from reelkit.sources.csv import READ_OPTIONS, read_csv, write_csv


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    for name in ("openCostInBytes", "maxPartitionBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def test_many_tasks_read_the_rows_of_one(spark, tmp_path, small_blocks):
    rng = random.Random(8)
    texts = [None, "", "plain", "a,b", 'say ""', '"', "\n", '\n"\n', "x\r\ny", " kept ", "漢字\n",
             "line\n" * 60, '"",\n' * 40]
    rows = [(i, *rng.choices(texts, k=2), rng.random()) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, a string, b string, x double")
    path = write_csv(df.repartition(2), str(tmp_path / "csv"))
    whole = spark.read.options(**READ_OPTIONS).option("multiLine", True).schema(df.schema).csv(path)
    want = sorted(map(repr, whole.collect()))
    assert len(want) == len(rows)
    for size in (40, 333, 5000, 1 << 27):
        small_blocks(size)
        got = read_csv(spark, path, df.schema)
        assert sorted(map(repr, got.collect())) == want


def test_line_ends_headers_and_empty_lines(spark, tmp_path, small_blocks):
    (tmp_path / "a.csv").write_bytes(b'"n\n1",t\r\n1,"two\r\nlines"\r\n\r\n2,x\r\n')
    (tmp_path / "b.csv").write_bytes(b"n,t\n3,last")
    (tmp_path / "c.csv").write_bytes(b"n,t\n")
    schema = spark.createDataFrame([], "n int, t string").schema
    for size in (8, 1000):
        small_blocks(size)
        got = sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect()))
        assert got == [(1, "two\r\nlines"), (2, "x"), (3, "last")]


def test_files_of_every_size_are_read_whole(spark, tmp_path, small_blocks, monkeypatch):
    texts = [None, "", "plain", 'a,"b"', "\r", "x\r\ny\n", " kept ", "漢字\n", "\\", "NaN"]
    rows = [(i, text, text, float("nan")) for i, text in enumerate(texts)] + [(None,) * 4] * 2
    df = spark.createDataFrame(rows, "id long, a string, b string, x double")
    path = str(tmp_path / "csv")
    write_csv(df.coalesce(1), path)
    df.limit(3).coalesce(1).write.mode("append").options(**READ_OPTIONS).csv(path)
    want = sorted(repr(tuple(v or None for v in r)) for r in [*rows, *rows[:3]])
    small_blocks(40)
    sizes = sorted(f.stat().st_size for f in tmp_path.glob("csv/*.csv"))
    assert len(sizes) == 2
    for limit in (0, sizes[0], sizes[1]):
        monkeypatch.setattr("reelkit.sources.csv.ONE_TASK", limit)
        got = read_csv(spark, path, df.schema, lf_ends=True).collect()
        assert sorted(repr(tuple(v or None for v in r)) for r in got) == want


def test_a_file_of_usual_size_is_scanned_once(spark, tmp_path, capsys):
    df = spark.createDataFrame([(1, "a\nb")], "n int, t string")
    read_csv(spark, write_csv(df, str(tmp_path / "csv")), df.schema, lf_ends=True).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
