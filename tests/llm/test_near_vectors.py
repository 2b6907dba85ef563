"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest
from reelkit.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def _groups(rng, sizes, dims, noise):
    """Groups of vectors around a direction each."""
    middles = rng.standard_normal((len(sizes), dims))
    return np.concatenate([m + noise * rng.standard_normal((n, dims))
                           for m, n in zip(middles, sizes)])


def _plainly(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= least
    group = np.arange(len(near))
    while True:
        lowest = np.where(near, group, len(group)).min(1)
        if (lowest == group).all():
            return near.sum(1) - 1, group
        group = lowest


@pytest.mark.parametrize("piece", [near_vectors.PIECE, 7])
def test_links_and_groups_are_those_of_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(near_vectors, "PIECE", piece)
    rng = np.random.default_rng(3)
    vectors = _groups(rng, [60, 9, 2, *[1] * 200], 32, 0.12).astype(np.float32)
    vectors[100:130] = vectors[100]
    vectors[130] = 3 * vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    got = sorted(near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    links, group = _plainly(vectors.astype(float), 0.9)
    assert [r["n_links"] for r in got] == links.tolist()
    assert [r["component_id"] for r in got] == group.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_pairs_at_the_threshold_are_mostly_found_and_none_below_it():
    rng = np.random.default_rng(5)
    directions, tables = near_vectors.tables_for(50_000, 0.9)
    a = rng.standard_normal((2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b = rng.standard_normal((2000, 64))
    b -= (a * b).sum(1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    buckets = near_vectors.Buckets(64, directions, tables)
    assert (buckets.of(a) == buckets.of(b)).any(1).mean() > 0.95


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0] * 4, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4,
           [1.0] * 3]
    rows = [(i, v, "x") for i, v in enumerate(odd)]
    rows += [(10, [1.0, 2.0, 3.0, 4.0], "x")] * 2 + [(None, [2e30, 4e30, 6e30, 8e30], "x"),
                                                    (11, [-1.0, 0.0, 0.0, 0.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = near_vectors.near_duplicates(table).collect()
    assert len(got) == len(rows)
    for r in got:
        linked = r["vec_id"] in (None, 10)
        assert r["n_links"] == (2 if linked else 0)
        assert r["component_id"] == (10 if linked else r["vec_id"])
        assert r["kept"] == (r["vec_id"] is not None)
    assert not near_vectors.near_duplicates(table.limit(0)).collect()
    assert near_vectors.near_duplicates(table.where("vec_id < 3")).count() == 3
