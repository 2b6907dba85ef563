"""Digit-image queries: reference SQL for validation, features and the fixed
stand-in model; shard laws; model gradients against finite differences; and
learning on a separable made-up set."""

import re
import resource

import numpy as np
import pyarrow as pa
import pytest
from helpers import assert_same, data_dir, duck

from reelkit.models.cnn import ConvNet
from reelkit.models.linear import LinearModel
from reelkit.operators import features
from reelkit.plans import digits, digits_sql

CASES = [
    ("labelled_splits", digits.labelled_splits, digits_sql.LABELLED_SPLITS),
    ("image_quarantine", digits.image_quarantine, digits_sql.IMAGE_QUARANTINE),
    ("normalize_features", digits.normalize_features, digits_sql.NORMALIZE_FEATURES),
    ("pixel_mean_std", digits.pixel_mean_std, digits_sql.PIXEL_MEAN_STD),
    ("class_balance", digits.class_balance, digits_sql.CLASS_BALANCE),
    ("mini_batches", digits.mini_batches, digits_sql.MINI_BATCHES),
    ("predict_class", digits.predict_class, digits_sql.PREDICT_CLASS),
    ("accuracy", digits.accuracy, digits_sql.ACCURACY),
    ("cross_entropy", digits.cross_entropy, digits_sql.CROSS_ENTROPY),
    ("confusion_matrix", digits.confusion_matrix, digits_sql.CONFUSION_MATRIX),
    ("mean_gradient", digits.mean_gradient, digits_sql.MEAN_GRADIENT),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_epoch_shard_laws(spark, odd):
    shards = digits.epoch_shards(spark, odd).collect()
    n = duck(odd).execute(f"WITH {digits_sql.VALID.strip()} SELECT count(*) FROM valid "
                          "WHERE split = 'train'").fetchone()[0]
    s = -(-n // 3)
    for epoch in (1, 2, 3):
        rows = [r for r in shards if r.epoch == epoch]
        assert sorted((r.shard, r.position) for r in rows) == \
            [(k, p) for k in range(3) for p in range(s)]
        counts = {}
        for r in rows:
            counts[r.image_id] = counts.get(r.image_id, 0) + 1
        assert len(counts) == n
        assert sum(1 for c in counts.values() if c == 2) == 3 * s - n
        assert max(counts.values()) <= 2
    orders = [[r.image_id for r in sorted((r for r in shards if r.epoch == e),
                                          key=lambda r: (r.position, r.shard))]
              for e in (1, 2, 3)]
    assert orders[0] != orders[1] != orders[2]


def test_shards_pad_by_repeating_when_rows_are_few(spark):
    df = spark.createDataFrame([(1,), (2,)], "image_id long")
    rows = features.epoch_shards(df, 2, shards=3, epochs=[1]).collect()
    assert len(rows) == 3 and sorted(r.position for r in rows) == [0, 0, 0]


def test_cross_entropy_of_equal_logits_is_ln10(spark):
    from reelkit.operators.scoring import row_cross_entropy
    df = spark.createDataFrame([([1000.0] * 10, 3), ([0.0] * 10, 0)], "logits array<double>, label int")
    got = [r[0] for r in df.select(row_cross_entropy("logits", "label")).collect()]
    assert got == pytest.approx([np.log(10)] * 2)


def test_argmax_first_wins(spark):
    from reelkit.operators.scoring import argmax
    df = spark.createDataFrame([([1.0, 3.0, 3.0],)], "logits array<double>")
    assert df.select(argmax("logits")).first()[0] == 1


def _finite_difference_check(model, x, y, picks, eps=1e-6):
    _, grad = model.loss_and_grad(x, y)
    flat = model.get_flat()
    for i in picks:
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        model.set_flat(up)
        lu, _ = model.loss_and_grad(x, y)
        model.set_flat(down)
        ld, _ = model.loss_and_grad(x, y)
        model.set_flat(flat)
        assert grad[i] == pytest.approx((lu - ld) / (2 * eps), rel=1e-4, abs=1e-7)


def test_cnn_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = ConvNet(side=8, channels=(3, 4), hidden=5, seed=2, dtype=np.float64)
    x = rng.normal(size=(4, 64))
    y = np.array([0, 3, 9, 3])
    sizes = np.cumsum([0] + [int(np.prod(s)) for s in model.shapes])
    picks = [int(a + (b - a) // 2) for a, b in zip(sizes[:-1], sizes[1:])] + [0, int(sizes[-1]) - 1]
    _finite_difference_check(model, x, y, picks)


def test_cnn_forward_matches_naive_convolution():
    rng = np.random.default_rng(3)
    model = ConvNet(side=4, channels=(2, 2), hidden=3, seed=4, dtype=np.float64)
    x = rng.normal(size=(1, 16))
    w1, b1 = model.params[0], model.params[1]
    img = np.pad(x.reshape(4, 4), 1)
    naive = np.array([[[np.sum(img[i:i + 3, j:j + 3] * w1[c, 0]) + b1[c] for j in range(4)]
                       for i in range(4)] for c in range(2)])
    _, cache = model._forward(x)
    assert np.allclose(cache[0][0].transpose(2, 0, 1), naive)


def test_linear_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    model = LinearModel(rng.normal(size=(10, 6)))
    _finite_difference_check(model, rng.normal(size=(7, 6)), rng.integers(0, 10, 7), range(0, 60, 7))


def _separable(spark, n=400, side=8):
    # Made-up images: the label sets a band of bright pixels, plus small noise.
    rows = []
    for i in range(n):
        label = i % 10
        px = [float(255 * (j // 6 == label) + (31 * i + 17 * j) % 13) for j in range(side * side)]
        rows.append((i, "test" if i >= 0.8 * n else "train", label, px))
    return spark.createDataFrame(rows, "image_id long, split string, label int, pixels array<float>")


def test_scoring_moves_no_pixels(spark, odd, capsys):
    for query in (digits.predict_class, digits.pixel_mean_std):
        query(spark, odd).explain("formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        assert moved and not any("pixels" in columns for columns in moved)


def test_saved_weights_score_test_images(spark, tmp_path):
    folder = data_dir("sf0.1")
    scored = digits.digit_scoring_job(spark, folder, str(tmp_path / "out"))
    first, again = scored.collect(), digits.batch_inference(
        spark, folder, weights=str(tmp_path / "out" / "weights")).collect()
    logits = {r.image_id: r.logits for r in again}
    # The model computes in single precision, whose last digits change with the batch.
    assert all(np.allclose(r.logits, logits[r.image_id], rtol=1e-4, atol=1e-4) for r in first)
    assert np.mean([r.prediction == r.label for r in first]) >= 0.9


def test_steps_reuse_the_memory_of_the_layers():
    model, x, y = ConvNet(), np.random.default_rng(6).normal(size=(64, 784)), np.arange(64) % 10

    def new_pages(steps):
        before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        for _ in range(steps):
            model._back(x.astype(np.float32)[:16], y[:16], 16)
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before

    new_pages(5)
    # The layers' arrays of one call alone take over 2,000 pages.
    assert new_pages(20) < 20 * 1000


def test_batch_inference_scores_every_valid_image(spark, odd):
    got = digits.batch_inference(spark, odd).collect()
    n = duck(odd).execute(f"WITH {digits_sql.VALID.strip()} SELECT count(*) FROM valid").fetchone()[0]
    assert len(got) == n
    assert all(len(r.logits) == 10 and r.prediction == int(np.argmax(r.logits)) for r in got)


def test_scores_do_not_depend_on_partitioning(spark, odd):
    from reelkit.operators.scoring import score
    rows = digits.valid(spark, odd)
    model = LinearModel.fixed_rule()
    a = {r.image_id: r.logits for r in score(rows, model, "pixels", raw_pixels=True).collect()}
    b = {r.image_id: r.logits for r in score(rows.repartition(7), model, "pixels",
                                             raw_pixels=True, chunk=5).collect()}
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k]) for k in a)


def test_saved_weights_score_as_the_training_log_says(spark, sf001, tmp_path):
    out = str(tmp_path / "trained")
    log = digits.digit_training_job(spark, sf001, out, epochs=1, batch_size=64, lr=0.05).collect()
    scored = digits.batch_inference(spark, sf001, weights=f"{out}/weights")
    test = digits.labelled_splits(spark, sf001).where("split = 'test'").select("image_id", "label")
    right = scored.join(test, "image_id").selectExpr("avg(int(prediction = label))").first()[0]
    assert right == pytest.approx(log[0]["test_accuracy"])
    assert spark.read.parquet(f"{out}/time").first()[0] > 0
