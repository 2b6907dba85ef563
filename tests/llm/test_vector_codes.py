"""Vector codes against direct assignment and averaging of integer parts."""

import hashlib

import numpy as np
import pytest
from reelkit.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def _plainly(rows, parts, entries, rounds):
    x = np.floor(np.array([v for _, v, *_ in rows]) * 4096).astype(int)
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for i in range(rounds + 1):
        away = ((x[:, :, None] - books[None]) ** 2).sum(3)
        code, error = away.argmin(2), away.min(2).sum(1)
        if i < rounds:
            for p, e in np.ndindex(books.shape[:2]):
                if (code[:, p] == e).any():
                    books[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return ["".join(f"{c:02x}" for c in row) for row in code], error.tolist(), books


def test_codes_are_those_of_direct_assignment(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(12).round(1).tolist(), i % 3 or None, "x") for i in range(150)]
    rows[20] = (20, rows[3][1], 1, "x")
    got = sorted(vector_codes.compress(
        spark.createDataFrame(rows, SCHEMA), parts=4, entries=9, rounds=3).collect())
    code, error, books = _plainly(rows, 4, 9, 3)
    assert [r["code"] for r in got] == code and [r["error"] for r in got] == error
    of_label = {}
    for (_, _, label, _), e in zip(rows, error):
        of_label[label] = of_label.get(label, 0) + e
    assert [r["label_error"] for r in got] == [of_label[r[2]] for r in rows]
    numbers = ",".join(str(n) for n in books.ravel())
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(numbers.encode()).hexdigest()}


@pytest.mark.parametrize("spread", [2, 40, 100_000])
def test_tree_finds_the_nearest_entry_and_the_lower_of_ties(spread):
    rng = np.random.default_rng(spread)
    for entries in (1, 2, 3, 16, 200):
        book = rng.integers(-spread, spread, (entries, 3))
        rows = rng.integers(-spread, spread, (500, 3))
        away = ((rows[:, None] - book) ** 2).sum(2)
        best, least = vector_codes.EntryTree(book).nearest(rows)
        assert (best == away.argmin(1)).all() and (least == away.min(1)).all()


def test_odd_vectors_are_left_out(spark):
    good = [0.5] * 10
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [1e30] * 10, [1.0] * 9]
    rows = [(None, good, None, "x"), (1, good, 1, "x"), (1, good, 1, "x")]
    rows += [(i, v, 1, "x") for i, v in enumerate(odd, 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = vector_codes.compress(table).collect()
    assert sorted(map(str, [r["vec_id"] for r in got])) == ["1", "1", "None"]
    assert {(r["code"], r["error"], r["label_error"]) for r in got} == {("00" * 8, 0, 0)}
    assert not vector_codes.compress(table.where("vec_id > 1")).collect()
    assert not vector_codes.compress(table.limit(0)).collect()
    assert not vector_codes.compress(table.where("vec_id = 2")).collect()
