"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest
from reelkit.llm import spellings


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plainly(words, least_chars, times):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least_chars).items() if c > 1}
    near = {w: [o for o in n if _near(w, o)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if n[b] >= times * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


@pytest.mark.parametrize("most", [spellings.WORDS_PER_PASS, 40])
def test_forms_are_those_of_all_pairs(spark, most):
    rng = random.Random(2)
    words = [None, "", "a", "aa", "aa", "aaa", "aaa", "é" * 3000, "é" * 3000, "é" * 2999,
             "é" * 2999, "漢字\U0001f600a", "漢字\U0001f600a", "漢字a", "漢字a"]
    words += ["".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(1500)]
    words += ["stone"] * 900 + ["stine"] * 90 + ["stinex"] * 9 + ["stinexx"] * 2
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = spellings.group(table, least_chars=2, times=3, most=most).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == _plainly(words, 2, 3)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Über-STRASSE's ÀB, x1y 漢字", "x"), (2, None, "x"), (None, "", "x"), (3, "q" * 9, "x")],
        "doc_id long, text string, word string")
    assert sorted(map(tuple, spellings.runs(docs, least_chars=2).collect())) == [
        (1, "strasse"), (1, "Àb"), (1, "Über".replace("R", "r")), (3, "q" * 9)]


def test_no_words(spark):
    assert not spellings.group(spark.createDataFrame([], "word string")).collect()
    assert not spellings.group(spark.createDataFrame([("alone and long",)], "word string")).collect()
