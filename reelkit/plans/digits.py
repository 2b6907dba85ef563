"""Queries and jobs over labelled digit images (table ``digit_images``:
image_id, split, label, pixels), from validation to training."""

from __future__ import annotations

import time
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.models.cnn import ConvNet
from reelkit.models.linear import LinearModel
from reelkit.operators import features, scoring, training
from reelkit.session import scratch_dir
from reelkit.sources.tables import read_table

SHARDS = 3
EPOCHS = (1, 2, 3)
BATCH = 128
#: Steps that a model needs at least to score images well.
STEPS = 120
#: Cores that a training task computes on, alone and next to the other settings' tasks.
THREADS, SHARED_THREADS = 4, 3
#: Batch sizes and learning rates to choose from.
SETTINGS = [(64, 0.01), (64, 0.05), (128, 0.01), (128, 0.05)]


def digit_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_images")


def valid(spark: SparkSession, root: str) -> DataFrame:
    return features.valid_images(digit_images(spark, root))


def _split(spark, root, name):
    # The split is chosen first, so repeats are only looked for within it.
    return features.valid_images(digit_images(spark, root).where(F.col("split") == name))


def labelled_splits(spark: SparkSession, root: str) -> DataFrame:
    return valid(spark, root).select("image_id", "split", "label", "pixels")


def image_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return features.quarantine(digit_images(spark, root))


def normalize_features(spark: SparkSession, root: str) -> DataFrame:
    return valid(spark, root).select("image_id", "split", "label",
                                     features.normalize("pixels").alias("features"))


def pixel_mean_std(spark: SparkSession, root: str) -> DataFrame:
    return features.pixel_mean_std(
        digit_images(spark, root).where((F.col("split") == "train") & features.is_valid()))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return features.class_balance(valid(spark, root))


def epoch_shards(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    train = _split(spark, root, "train").select("image_id")
    count = train.count()
    sharded = features.epoch_shards(train, count, SHARDS, EPOCHS, seed)
    return sharded.select("epoch", "shard", "position", "image_id")


def mini_batches(spark: SparkSession, root: str) -> DataFrame:
    return features.mini_batches(epoch_shards(spark, root), BATCH)


# ------------------------------------------------ fixed stand-in linear model

def _scored(spark, root, split=None):
    rows = digit_images(spark, root)
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return _score_once(rows, LinearModel.fixed_rule(), ("image_id", "label"))


def _score_once(images: DataFrame, model, keep: tuple[str, ...]) -> DataFrame:
    """Logits of every valid image once. Repeats are scored too and removed
    afterwards, so no pixels are shuffled."""
    return scoring.score(images.where(features.is_valid()), model, "pixels", raw_pixels=True,
                         keep=keep, chunk=256).dropDuplicates(["image_id"])


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("image_id", "logits",
                                       scoring.argmax("logits").alias("prediction"))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return scoring.accuracy(_scored(spark, root, "test"))


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    return scoring.mean_cross_entropy(_scored(spark, root, "test"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return scoring.confusion_matrix(_scored(spark, root, "test"))


def mean_gradient(spark: SparkSession, root: str) -> DataFrame:
    return scoring.mean_gradient(_split(spark, root, "train"), LinearModel.fixed_rule())


# ------------------------------------------------ convolutional classifier

def batch_inference(spark: SparkSession, root: str, seed: int = 0,
                    weights: str | None = None) -> DataFrame:
    """Ten logits per valid image from the convolutional classifier, with the
    predicted class. ``weights`` is the folder ``weights`` of a training job;
    without it the classifier is trained first."""
    weights = weights or _enough_training(spark, root, seed=seed).weights_path
    model = training.load_weights(spark, ConvNet(seed=seed), weights)
    scored = _classify(digit_images(spark, root), model, ("image_id",))
    return scored.select("image_id", "logits", scoring.argmax("logits").alias("prediction"))


def _classify(images: DataFrame, model: ConvNet, keep: tuple[str, ...]) -> DataFrame:
    """Logits of every valid image once. Layers of convolutions take much longer than
    moving an image, so the images are first dealt to all tasks, however few files or
    row groups hold them."""
    return scoring.score(features.valid_images(images), model, "pixels", raw_pixels=True,
                         keep=keep, chunk=256)


def _fit(spark, root, model, shards, out=None, epochs=len(EPOCHS), batch_size=BATCH, lr=0.01):
    """Train on the train split. The trained weights and the total time are
    written to ``weights`` and ``time`` below ``out``."""
    return training.fit(_split(spark, root, "train"), _split(spark, root, "test"), model,
                        out or scratch_dir(spark, "training"), epochs=epochs,
                        batch_size=batch_size, lr=lr, momentum=0.9, shards=shards,
                        threads=THREADS)


def _enough_training(spark: SparkSession, root: str, out: str | None = None,
                     epochs: int = len(EPOCHS), batch_size: int = BATCH, lr: float = 0.01,
                     seed: int = 0) -> training.TrainingResult:
    """The convolutional classifier after at least ``STEPS`` steps."""
    return training.fit(_split(spark, root, "train"), None, ConvNet(seed=seed),
                        out or scratch_dir(spark, "training"), epochs=epochs,
                        batch_size=batch_size, lr=lr, least_steps=STEPS, threads=THREADS)


def train_linear_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The log of a linear classifier's training. Its weights are below ``out``, in the
    folder that the metadata of column ``epoch`` name."""
    return _fit(spark, root, LinearModel.zeros(), 1, out).log_frame(spark)


def digit_training_job(spark: SparkSession, root: str, out: str | None = None,
                       epochs: int = len(EPOCHS), batch_size: int = BATCH,
                       lr: float = 0.01) -> DataFrame:
    return _fit(spark, root, ConvNet(seed=0), 1, out, epochs, batch_size, lr).log_frame(spark)


def digit_scoring_job(spark: SparkSession, root: str, out: str | None = None,
                      epochs: int = len(EPOCHS), batch_size: int = BATCH,
                      lr: float = 0.01) -> DataFrame:
    """Train the convolutional classifier for at least ``STEPS`` steps and score
    every valid test image with the weights read back from below ``out``."""
    trained = _enough_training(spark, root, out, epochs, batch_size, lr)
    model = training.load_weights(spark, ConvNet(seed=0), trained.weights_path)
    test = digit_images(spark, root).where(F.col("split") == "test")
    return _classify(test, model, ("image_id", "label")).withColumn(
        "prediction", scoring.argmax("logits"))


def digit_settings_search(spark: SparkSession, root: str) -> DataFrame:
    """Train with each of ``SETTINGS`` at the same time, choose the one that is
    best on a held-out fifth of the train images, and test only that one."""
    path = scratch_dir(spark, "search")
    _split(spark, root, "train").write.parquet(path)
    train = spark.read.parquet(path)
    held_out = F.col("image_id") % 5 == 0
    fitting = train.where(~held_out)

    def tried(setting: tuple[int, float]) -> tuple[training.TrainingResult, float | None]:
        result = training.fit(fitting, None, ConvNet(seed=0), scratch_dir(spark, "training"),
                              epochs=len(EPOCHS), batch_size=setting[0], lr=setting[1],
                              least_steps=STEPS, threads=SHARED_THREADS)
        return result, training.share_right(train.where(held_out), result.model)

    with ThreadPool(len(SETTINGS)) as pool:
        results = pool.map(tried, SETTINGS)
    best = max(range(len(SETTINGS)), key=lambda i: results[i][1] or 0.0)
    tested = training.share_right(_split(spark, root, "test"), results[best][0].model)
    rows = fitting.count()
    return spark.createDataFrame(
        [(size, lr, rows, right, result.seconds, i == best, tested if i == best else None)
         for i, ((size, lr), (result, right)) in enumerate(zip(SETTINGS, results))],
        "batch_size int, learning_rate double, fit_rows long, validation_accuracy double, "
        "train_seconds double, chosen boolean, test_accuracy double")


def digit_training_sharded(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root, ConvNet(seed=0), SHARDS).log_frame(spark)


def training_time_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock time of the convolutional training with one worker and
    with three data-parallel workers, and the speedup of the latter."""
    rows = []
    for workers in (1, SHARDS):
        start = time.perf_counter()
        result = _fit(spark, root, ConvNet(seed=0), workers)
        rows.append((workers, time.perf_counter() - start, result.seconds,
                     result.epochs[-1][1] if result.epochs else None,
                     result.epochs[-1][2] if result.epochs else None))
    base = rows[0][1]
    return spark.createDataFrame(
        [(w, total, loop, base / total if total else None, loss, acc)
         for w, total, loop, loss, acc in rows],
        "workers int, time_seconds double, training_loop_seconds double, "
        "speedup double, final_loss double, final_test_accuracy double")


def main(argv: list[str] | None = None) -> None:
    """``python -m reelkit.plans.digits <tables folder> <out> [epochs] [batch size]
    [learning rate]``: train the convolutional classifier and show its log."""
    import sys

    from reelkit.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    if not 2 <= len(args) <= 5:
        raise SystemExit(main.__doc__)
    settings = dict(zip(("epochs", "batch_size", "lr"),
                        (kind(x) for kind, x in zip((int, int, float), args[2:]))))
    digit_training_job(build_session(), args[0], args[1], **settings).show()


if __name__ == "__main__":
    main()
