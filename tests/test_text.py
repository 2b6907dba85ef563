"""Text queries: reference SQL, brute-force checks of the approximate ones,
and tokenising against Python's str.split()."""

import math
from collections import Counter

import pytest
from helpers import assert_same, duck
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkit.operators import mentions, words
from reelkit.plans import text, text_sql

CASES = [
    ("tokenize_lines", text.tokenize_lines, text_sql.TOKENIZE_LINES, False),
    ("word_count", text.word_count, text_sql.WORD_COUNT, False),
    ("word_count_job", text.word_count_job, text_sql.WORD_COUNT_JOB, True),
    ("top_words_per_file", text.top_words_per_file, text_sql.TOP_WORDS_PER_FILE, False),
    ("text_index", text.text_index_job, text_sql.TEXT_INDEX, False),
    ("film_mentions", text.film_mentions, text_sql.FILM_MENTIONS, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql, ordered):
    assert_same(query(spark, sf001), duck(sf001), sql, ordered=ordered)


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql, ordered):
    assert_same(query(spark, odd), duck(odd), sql, ordered=ordered)


def _exact_counts(root):
    return dict(duck(root).execute(text_sql.WORD_COUNT).fetchall())


def test_approx_distinct_words_within_five_percent(spark, sf001):
    exact = len(_exact_counts(sf001))
    est = text.approx_distinct_words(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_bounds(spark, odd):
    exact = _exact_counts(odd)
    total = sum(exact.values())
    got = {r.word: r.n for r in text.frequent_words_approx(spark, odd).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(est - exact[w]) <= 0.0005 * total


def test_frequent_words_with_tiny_summaries_keeps_error_bound(spark):
    # Made-up lines with a steep frequency curve; 20 counters force many evictions.
    lines = [" ".join(["w%d" % (i % (j + 1)) for i in range(40)]) for j in range(60)]
    df = spark.createDataFrame([(x,) for x in lines], "value string").repartition(4)
    exact = Counter(t for x in lines for t in x.split())
    total = sum(exact.values())
    got = {r.word: r.n for r in words.frequent_words(df, share=0.2).collect()}
    for w, n in exact.items():
        if n >= 0.2 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] - total / 21 <= est <= exact[w]


def test_frequent_words_finds_every_word_of_a_small_share(spark):
    # Made-up words: 5,000 occur twice, 1,000 once.
    share = 1 / 6000
    df = spark.createDataFrame([(f"w{i} w{i}" if i < 5000 else f"r{i}",) for i in range(6000)],
                               "value string").repartition(4)
    got = {r.word for r in words.frequent_words(df, share=share).collect()}
    assert got >= {f"w{i}" for i in range(5000)}


def test_tokens_of_mixed_whitespace(spark):
    # Made-up lines mixing tab, no-break and ideographic spaces.
    lines = ["a b\ta", "", "  A a,  ", "b　c a"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == {"a": 3, "b": 2, "A": 1, "a,": 1, "c": 1}


WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab,Z中") + list(WS) + ["​"]),
                        max_size=12), min_size=1, max_size=6))
def test_tokens_equal_python_split(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: list(r.tokens) for r in words.tokenize(df, keep=("line_no",)).collect()}
    assert got == {i: x.split() for i, x in enumerate(lines)}


def test_mentions_in_every_shard(spark):
    phrases = ["abab", "bab", "abab c", "a b", "漢字", "x", None, ""]
    lines = [("f", 1, "ababab c"), ("f", 1, "ababab c"), ("f", 2, "a  b"), ("g", 1, "漢字漢字x"),
             ("g", 2, ""), ("h", 1, None), ("h", 2, "xab")]
    table = spark.createDataFrame(lines, "path string, line_no long, value string")
    wanted = spark.createDataFrame([(p,) for p in phrases * 2], "title string")
    plain = {(p, len(at), len({f for f, _ in at})) for p in phrases if p
             for at in [{(f, n) for f, n, v in lines if p in (v or "")}] if at}
    for size in (5, 1000):
        assert set(mentions.mentions(table, wanted, "title", size).collect()) == plain
    assert not mentions.mentions(table, wanted.limit(0), "title").collect()


def test_index_of_common_words(spark, tmp_path, monkeypatch):
    # Made-up lines: "all" is in every file, "some" in half of them; two files are listed twice.
    lines = [(f"f{i}", k, f"all w{i} {'some' if i % 2 else ''} all w{k}")
             for i in range(40) for k in range(3)] + [("f40", 0, " "), (None, 0, "all"), ("f1", None, "x")]
    df = spark.createDataFrame(lines + lines[:6], "path string, line_no long, value string")
    count, first, spread = Counter(), {}, Counter()
    for path, k, value in lines:
        for word in value.split():
            count[word, path] += 1
            first[word, path] = min(first.get((word, path), k), k) if k is not None else k
    for word, _ in count:
        spread[word] += 1
    want = {(w, p): (n, first[w, p], round(n * math.log(41 / spread[w]), 9))
            for (w, p), n in count.items()}
    for i, (files, most) in enumerate([(100_000, 10_000), (30, 10_000), (5, 10_000), (0, 10_000), (5, 10)]):
        monkeypatch.setattr(words, "MANY_FILES", files)
        monkeypatch.setattr(words, "MOST_COMMON", most)
        got = words.index(df, str(tmp_path / str(i))).collect()
        assert len(got) == len(want)
        assert {(r.word, r.path): (r.n, r.first_line, round(r.weight, 9)) for r in got} == want


def test_index_moves_counts_once(spark, sf001, tmp_path, capsys):
    words.index(text.text_lines(spark, sf001), str(tmp_path / "counts")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_neighbouring_lines_are_counted_in_one_task(spark, sf001, capsys):
    words._counts(text.text_lines(spark, sf001)).explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert len(moves) == 2 and "hashpartitioning(path" in moves[1] and "block" in moves[1]


def test_index_is_stored_in_the_order_of_words(spark, sf001, tmp_path):
    text.text_index_job(spark, sf001, str(tmp_path / "index"))
    parts = [[(r.word, r.path) for r in spark.read.parquet(str(f)).collect()]
             for f in sorted(tmp_path.glob("index/part-*"))]
    assert all(rows == sorted(rows) for rows in parts)
    ranges = [(rows[0][0], rows[-1][0]) for rows in parts if rows]
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
