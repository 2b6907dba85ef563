"""Personal data by format, and by weak supervision where formats don't decide.

E-mail and network addresses, payment cards and phone numbers have formats
that can be checked; every valid one is reported. Names and identity numbers
have none that settles it. For these, candidate spans are voted on by
labelers: regular expressions, lists of names, and the words around. How
reliable each labeler is follows from how the votes on all candidates of the
corpus agree, by expectation-maximisation. The resulting probabilities then
train the classifier that decides the spans. It has two logistic parts: one on
votes and traits, and one on the words of a span and the words beside it, which
decides where no labeler has a vote. So it finds names that no list holds, if
the corpus mentions them the way it mentions others.

Votes and traits take few values, so the corpus is summed up as a small table
of how often each combination occurs, with some examples of each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "identity")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Searches skip fast to characters that a pattern begins with. So patterns begin with a set of
# characters, and look back from behind the first one at what must not come before it.
# A match never starts inside a run of digits: if the run's start fails, so does the rest.
IP = re.compile(r"([0-9](?<![0-9].)[0-9]*)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Words that announce a name and are no part of it.
_CUES = ("mr|mrs|ms|dr|herr|frau|monsieur|madame|mme|mlle|señora?|sra?|name|nombre|nom|contact|"
         "regards|sincerely|signed")
_UPPER = f"[{''.join(filter(str.isupper, map(chr, range(0x10000))))}]"
#: Small letters, and the accents that follow a letter in decomposed text.
_LOWER = f"[{''.join(filter(str.islower, map(chr, range(0x10000))))}\u0300-\u036f]"
#: A capital, then small letters, among them single capitals, hyphens and
#: apostrophes, but not the "'s" of a genitive.
_REST = rf"(?:(?:-|['’](?!s\b))?{_UPPER}?{_LOWER})+"
NAME = re.compile(rf"{_UPPER}(?<=\b.)(?<!(?=(?i:{_CUES})\b).){_REST}(?: {_UPPER}{_REST}){{1,2}}\b")
IDENTITY = re.compile(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")
#: Frequent given names.
GIVEN = frozenset("""
Alexander Alice Ana Andrea Andreas Anna Anne Anthony Antonio Barbara Brian Camille Carlos Carmen
Charles Charlotte Christian Christine Claire Claudia Daniel David Deborah Diego Elena Elizabeth
Emily Emma Eric Francisco Francois Frank George Hans Helen Isabelle James Jan Jean Jennifer Jessica
Joan John Jorge Jose Joseph Juan Julia Julie Karen Karl Kevin Klaus Laura Linda Lisa Lucas Lucia
Luis Manuel Marco Margaret Maria Marie Mark Martin Mary Matthew Michael Michel Miguel Nancy Nicolas
Pablo Patricia Patrick Paul Pedro Peter Philippe Pierre Richard Robert Sandra Sara Sarah Sofia Sophie
Stefan Stephen Steven Susan Thomas Ursula William Wolfgang
Álvaro André Andrés Ángel Björn Élodie Émilie Éric François Françoise Günter Hélène Inés Jérôme Jörg
José Jürgen Lucía María Óscar Raúl René Sofía Stéphane Zoé
""".split())
#: Capitalised words that begin places, dates and titles rather than names.
OTHER = frozenset("""
January February March April May June July August September October November December
Monday Tuesday Wednesday Thursday Friday Saturday Sunday The This That These Those New North South
East West Saint United University Street Avenue License Public General Version Copyright
""".split())
PERSON_CUE = re.compile(rf"(?:\b(?:{_CUES})\b\.?[:,]?\s*)$", re.IGNORECASE)
IDENTITY_CUE = re.compile(r"(?:ssn|social security|identity|tax id|passport)\D{0,20}$",
                          re.IGNORECASE)

#: Examples of each combination of votes and traits that the words are learned from, at most.
EXAMPLES = 1000
#: Weights that hashed words and parts of words share.
BUCKETS = 1 << 15
#: Log-odds from which words alone make a span personal.
SURE = 1.0

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Model:
    """Weights of votes and traits, and of hashed words."""
    votes: np.ndarray
    words: np.ndarray


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield "email", at - local, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def formatted(text: str) -> list[Span]:
    """Valid spans of the four base kinds, by kind, then by start."""
    found = list(_emails(text))
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Spans that may be personal, each with three votes (format, list of
    names, context; 1 for, -1 against, 0 none) and two traits (kind, begins a
    line)."""
    for m in NAME.finditer(text):
        words = m[0].split(" ")
        given = not GIVEN.isdisjoint(words[0].split("-"))
        listed = 1 if given else -1 if OTHER.intersection(words) else 0
        cue = 1 if PERSON_CUE.search(text, max(0, m.start() - 24), m.start()) else 0
        begins = m.start() == 0 or text[m.start() - 1] == "\n"
        yield ("name", *m.span()), (0 if len(words) == 2 else -1, listed, cue, 0, int(begins))
    for m in IDENTITY.finditer(text):
        area, group, serial = m[0].split("-")
        valid = area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"
        cue = 1 if IDENTITY_CUE.search(text, max(0, m.start() - 40), m.start()) else 0
        begins = m.start() == 0 or text[m.start() - 1] == "\n"
        yield ("identity", *m.span()), (1 if valid else -1, 0, cue, 1, int(begins))


def clues(text: str, start: int, end: int) -> list[int]:
    """Hashed words of a span: its first and last word, their beginnings and
    endings, after the words right before and behind it on the same line. A missing
    word is 0, whose weight stays 0."""
    words = text[start:end].split(" ")
    before = re.split(r"\s", text[max(0, start - 24):start].rstrip(" "))[-1]
    after = re.split(r"\s", text[end:end + 24].lstrip(" "))[0]
    said = [before and f"<{before.lower()}", after and f">{after.lower()}"]
    for place, word in ((0, words[0]), (1, words[-1])):
        said += [f"{place}{word}", f"{place}^{word[:2]}", f"{place}{word[-2:]}$", f"{place}{word[-3:]}$"]
    return [1 + zlib.crc32(part.encode()) % (BUCKETS - 1) if part else 0 for part in said]


def _by_words(seen: list[int], words: np.ndarray) -> bool:
    """Whether ``clues`` speak for a person: all of them, and those beside the span alone."""
    return words[seen].sum() > SURE and words[seen[:2]].sum() > SURE / 2


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely the candidates of each row of ``votes`` are personal.

    Expectation-maximisation over two hidden classes. Each labeler's votes
    are independent given the class, and having no vote says nothing. It starts
    from the belief, worth a hundredth of the candidates and never less than ten
    of them, that a labeler votes for a personal span in most cases and rarely
    for others; that keeps the classes from trading places."""
    worth = max(10.0, counts.sum() / 100)
    believed = worth * np.array([[0.50, 0.45, 0.05], [0.05, 0.35, 0.60]])
    chance = (believed / believed.sum(1, keepdims=True))[None].repeat(votes.shape[1], 0)
    share = 0.05
    for _ in range(rounds):
        logs = np.log([1 - share, share]) + sum(
            np.where(votes[:, [j]] != 0, np.log(chance[j][:, votes[:, j] + 1]).T, 0.0)
            for j in range(votes.shape[1]))
        personal = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        weight = np.stack([counts * (1 - personal), counts * personal])
        share = (weight[1].sum() + 0.05 * worth) / (counts.sum() + worth)
        for j in range(votes.shape[1]):
            seen = np.stack([weight[:, votes[:, j] == v].sum(1) for v in (-1, 0, 1)], 1)
            chance[j] = (seen + believed) / (seen + believed).sum(1, keepdims=True)
    return personal


def _features(patterns: np.ndarray) -> np.ndarray:
    votes, traits = patterns[:, :3], patterns[:, 3:]
    return np.hstack([votes == 1, votes == -1, traits, np.ones((len(patterns), 1))]).astype(float)


def fit(patterns: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of the span classifier, trained on the probabilities that
    ``reliabilities`` gives each pattern of votes and traits."""
    x = _features(patterns)
    if not len(x):
        return np.zeros(x.shape[1])
    target = reliabilities(patterns[:, :3], counts)
    weights, share = np.zeros(x.shape[1]), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(steps):
        gap = 1 / (1 + np.exp(-x @ weights)) - target
        weights -= 4 * (x.T @ (share * gap) + 1e-4 * weights)
    return weights


def fit_words(examples: np.ndarray, target: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of the hashed words in ``examples``, one row of ``clues`` each, for
    the probabilities ``target``. Personal and other examples weigh the same in
    total, and what was never seen speaks for neither. Each example is learned from
    twice, once without the span itself, so that the words beside it count for new names."""
    weights = np.zeros(BUCKETS)
    if not (target > 0.5).any():
        return weights
    beside = examples.copy()
    beside[:, 2:] = 0
    examples, target = np.vstack([examples, beside]), np.tile(target, 2)
    share = target / target.sum() + (1 - target) / max((1 - target).sum(), 1.0)
    for _ in range(steps):
        gap = share * (1 / (1 + np.exp(-weights[examples].sum(1))) - target)
        weights -= np.bincount(examples.ravel(), gap.repeat(examples.shape[1]), BUCKETS)
        weights *= 1 - 1e-4
        weights[0] = 0
    return weights


def train(docs: DataFrame, text: str = "text") -> Model:
    """A classifier from the candidates in all texts of ``docs``. Of each
    combination of votes and traits, up to ``EXAMPLES`` spans teach it words;
    spans without any vote teach nothing."""
    kind = pa.struct([("pattern", pa.list_(pa.int32())), ("clues", pa.list_(pa.int32()))])

    def described(text: str) -> list[dict]:
        return [{"pattern": votes, "clues": clues(text, start, end)
                 if kind == "name" and any(votes[:3]) else []}
                for (kind, start, end), votes in candidates(text)]

    @F.arrow_udf("array<struct<pattern:array<int>,clues:array<int>>>")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([described(t.as_py() or "") for t in texts], pa.list_(kind))

    table = (docs.select(F.inline(voted(F.col(text))))
             .groupBy("pattern", F.pmod(F.xxhash64("clues"), F.lit(EXAMPLES)).alias("slot"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("clues").alias("clues"))
             .orderBy("pattern", "slot").collect())
    rows = np.array([r["pattern"] for r in table], np.int64).reshape(-1, 5)
    patterns, which = np.unique(rows, axis=0, return_inverse=True)
    counts = np.bincount(which.ravel(), [r["n"] for r in table], len(patterns))
    votes = fit(patterns, counts)
    examples = [r["clues"] for r in table if r["clues"]]
    if not examples:
        return Model(votes, np.zeros(BUCKETS))
    likely = reliabilities(patterns[:, :3], counts)[which.ravel()]
    return Model(votes, fit_words(
        np.array(examples), likely[[bool(r["clues"]) for r in table]]))


def find(text: Column, model: Model) -> Column:
    """Personal data in a text as (kind, start, end), by kind in the order of
    ``KINDS``, then by start, in code points. A candidate that a labeler votes for is
    reported if votes and traits give it over one half; one without any vote, if
    its words and those beside it speak clearly for a person (``SURE``); one with
    votes against it only, never. A null or empty text has none. Spans of different kinds may overlap."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    taught = bool(model.words.any())

    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        found = formatted(text)
        for span, votes in candidates(text):
            if max(votes[:3]) > 0:
                personal = (_features(np.array([votes])) @ model.votes)[0] > 0
            else:
                personal = (taught and not any(votes[:3])
                            and _by_words(clues(text, *span[1:]), model.words))
            if personal:
                found.append(span)
        return [dict(zip(("kind", "start", "end"), s)) for s in found]

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([spans(t.as_py()) for t in texts], kind)
    return found(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that
    overlap become one, named after the first. Null stays null."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.concat(done["text"], gap, F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"),
                        F.when(s["start"] < done["at"], done["text"]).otherwise(new).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, step, lambda done: F.concat(
            done["text"], F.substring(text, done["at"] + 1, F.length(text)))))


def redacted(docs: DataFrame, model: Model, text: str = "text",
             length: str = "n_chars") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``length``
    set to the new number of characters where a text changed. Other columns
    stay as they are, whatever their names."""
    names = docs.columns
    own = {name: F.col(f"`{i}`") for i, name in enumerate(names)}
    plain = docs.toDF(*map(str, range(len(names)))).withColumn("_found", find(own[text], model))
    changed = plain.withColumn("_text", F.when(
        F.size("_found") > 0, redact(own[text], F.col("_found"))))
    new = own | {text: F.coalesce("_text", own[text]),
                 length: F.coalesce(F.length("_text").cast("bigint"), own[length])}
    return changed.select(*[new[name].alias(name) for name in names])
