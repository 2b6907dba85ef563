"""Document fingerprints from closed syncmers over words.

A run of ``RUN`` words is an anchor if, of the word pairs inside it, the one
with the smallest hash is its first or its last. Whether a run is an anchor
depends on its own words alone, so two texts that share a passage share the
anchors inside it, wherever the passage stands. An anchor enters the
fingerprint together with its distance to the anchor before it; comparing
these marks matches passages by layout as well as by words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkit.llm.spans import let

#: Words in a run, and word pairs in it. About two runs in seven are anchors.
RUN = 8
PAIRS = RUN - 1


def _anchors(pairs: Column) -> Column:
    """Marks of a text from the hashes of its word pairs."""
    def run(i: Column) -> Column:
        edge = F.least(F.get(pairs, i), F.get(pairs, i + PAIRS - 1))
        inner = F.least(*[F.get(pairs, i + j) for j in range(1, PAIRS - 1)])
        words = F.xxhash64(*[F.get(pairs, i + j) for j in range(0, PAIRS, 2)])
        return F.when(edge <= inner, F.struct(i.alias("at"), words.alias("words")))

    runs = F.transform(F.sequence(F.lit(0), F.size(pairs) - PAIRS), run)
    return let(F.filter(runs, lambda r: r.isNotNull()), lambda found: F.transform(
        found, lambda r, j: F.xxhash64(
            r["words"], r["at"] - F.coalesce(F.get(found, j - 1)["at"], r["at"]))))


def marks(text: Column) -> Column:
    """The fingerprint: a hash of each anchor and its distance, in text order.

    Words are separated by white space. A text too short to have an anchor has
    one mark, the hash of all its words. An empty, blank or null text has no
    marks. Equal texts have equal marks.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def of_words(w: Column) -> Column:
        pairs = F.transform(F.slice(w, 1, F.size(w) - 1),
                            lambda word, i: F.xxhash64(word, F.get(w, i + 1)))
        whole = F.array(F.xxhash64(w))
        return (F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                .when(F.size(w) < RUN, whole)
                .otherwise(let(let(pairs, _anchors), lambda found: F.when(
                    F.size(found) > 0, found).otherwise(whole))))

    return let(words, of_words)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct marks that two fingerprints have in common, 0 to 1;
    1 for two fingerprints without marks."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / every)


def written(fingerprint: Column) -> Column:
    """The fingerprint as text: eight hexadecimal digits for each mark."""
    low, lead = F.lit(0x7FFFFFFF), F.lit(0x80000000)
    return F.array_join(F.transform(
        fingerprint, lambda m: F.lower(F.hex(m.bitwiseAND(low) + lead))), "")
