"""Language identification with hashed subword embeddings.

A text is lower-cased and everything but letters becomes a space. Every run of
three or four bytes of what is left has a hashed embedding; their average goes
through a linear softmax. Embeddings and softmax are trained together by
stochastic gradient descent. As the softmax is linear, each hashed subword
has fixed class scores, so a text's scores are an average of table rows.

Part of the labelled rows are held back to calibrate the probabilities with a
temperature. A text is rejected if its language is more likely wrong than
right by that probability, or if it has no letter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows used of each language, at most.
ROWS_PER_LANGUAGE = 1000
BUCKETS, DIMS = 1 << 14, 16
#: Bytes hashed at once.
_CHUNK = 1 << 20
UNKNOWN = "und"

# A letter is itself, bytes of longer characters too; all else is a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: bytes) -> np.ndarray:
    """How often each hashed subword of three and four bytes occurs. Runs of
    spaces alone do not count."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK):
        part = data[start:start + _CHUNK + 3].astype(np.uint32)
        if len(part) < 3:
            break
        three = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        three = three[:_CHUNK]
        four = three[:len(part) - 3] | part[3:] << 24
        for grams, blank in ((three, 0x202020), (four, 0x20202020)):
            hashed = (grams[grams != blank] * np.uint32(2654435761)) >> np.uint32(18)
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class Model:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        scores = counts @ self.table / max(counts.sum(), 1) + self.bias
        shifted = np.exp((scores - scores.max()) / self.temperature)
        return shifted / shifted.sum()


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str],
        epochs: int = 12, rate: float = 20.0, seed: int = 0) -> Model:
    """Train on (bucket indexes, their shares) of texts; each fifth text is
    held back for the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    back = order[::5] if len(rows) > 20 else order[:0]
    train = np.setdiff1d(order, back)
    embeddings = rng.standard_normal((BUCKETS, DIMS)) / DIMS
    weights, bias = np.zeros((DIMS, len(languages))), np.zeros(len(languages))
    weights += rng.standard_normal(weights.shape) / DIMS
    share = len(labels) / (len(languages) * np.bincount(labels, minlength=len(languages)).clip(1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            at, part = rows[i]
            mean = part @ embeddings[at]
            scores = mean @ weights + bias
            gap = np.exp(scores - scores.max())
            gap /= gap.sum()
            gap[labels[i]] -= 1
            gap *= share[labels[i]]
            embeddings[at] -= step * part[:, None] * (weights @ gap)
            weights -= 0.05 * step * np.outer(mean, gap)
            bias -= 0.001 * step * gap
    table = embeddings @ weights
    held = np.array([rows[i][1] @ table[rows[i][0]] + bias for i in back])
    choices = np.geomspace(0.05, 20, 60)

    def loss(temperature: float) -> float:
        scaled = held / temperature
        top = scaled.max(1)
        return (np.log(np.exp(scaled - top[:, None]).sum(1)) + top
                - scaled[np.arange(len(back)), labels[back]]).mean()
    temperature = float(min(choices, key=loss)) if len(back) else 1.0
    return Model(languages, table.astype(np.float32), bias.astype(np.float32), temperature)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text",
          language: str = "lang") -> Model:
    """A model from the rows with a text and a language. Of each language, the
    ``ROWS_PER_LANGUAGE`` rows with the smallest hash of key and text are used,
    about, repeated rows once; their subword counts, not their texts, go to the
    driver. Without such rows the model knows no language."""
    labelled = docs.where(F.col(language).isNotNull())
    nothing_known = Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    counts = {r["l"]: r["n"] for r in labelled.groupBy(F.col(language).alias("l"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return nothing_known
    whole = 1 << 30
    cut = F.create_map(*[F.lit(x) for lang, n in counts.items()
                         for x in (lang, min(whole, whole * ROWS_PER_LANGUAGE // n))])

    @F.arrow_udf("struct<at:binary,n:binary>")
    def counted(texts: pa.Array) -> pa.Array:
        at, n = [], []
        for text in texts:
            counts = subwords(text.as_py() or b"")
            seen = np.flatnonzero(counts)
            at.append(seen.astype("<i4").tobytes())
            n.append(counts[seen].astype("<i4").tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(at, pa.binary()), pa.array(n, pa.binary())], ["at", "n"])

    sample = (labelled.where(F.pmod(F.xxhash64(key, text), F.lit(whole)) < cut[F.col(language)])
              .select(F.col(key).alias("k"), F.col(language).alias("l"),
                      counted(F.lower(text).cast("binary")).alias("c"))
              .where(F.length("c.at") > 0).distinct().collect())
    if not sample:
        return nothing_known
    sample.sort(key=lambda r: (str(r["k"]), r["l"], r["c"]["at"], r["c"]["n"]))
    languages = sorted({r["l"] for r in sample})
    counts = [np.frombuffer(r["c"]["n"], "<i4") for r in sample]
    rows = [(np.frombuffer(r["c"]["at"], "<i4"), n / n.sum()) for r, n in zip(sample, counts)]
    return fit(rows, np.array([languages.index(r["l"]) for r in sample]), languages)


def identify(text: Column, model: Model) -> Column:
    """(language, score, accepted) of a text: its most likely language with its
    calibrated probability. A text that is null or has no letter is ``und``
    with score 0 and is rejected, as is every text if the model knows no language;
    so is one whose score is at most 0.5."""
    kind = "struct<language:string,score:double,accepted:boolean>"

    @F.arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        found = [model.probabilities(subwords(t.as_py() or b"")) for t in texts]
        score = np.array([p.max() for p in found], np.float64)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[p.argmax()] for p in found], pa.string()),
             pa.array(score), pa.array(score > 0.5)], ["language", "score", "accepted"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                       F.lit(False).alias("accepted"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), scored(F.lower(text).cast("binary"))).otherwise(unknown)
