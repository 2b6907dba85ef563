"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the whole corpus in proportion to its weight,
but at most ``most`` times its own size; what a source cannot use is shared
again among the others. Each document of a source is then expected
``target / size`` times. The documents are ordered by size, their expected
copies are summed up from a random start, and a document is emitted once for
each whole number its sum passes. Neighbours in that order have like sizes,
so what a source yields differs from its target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.numbering import number_within
from reelkit.session import scratch_dir

#: Words are separated by the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Random starts are multiples of one part in so many, which sums keep exactly.
STARTS = 1 << 20


def targets(totals: DataFrame, most: float = 3.0) -> DataFrame:
    """``totals`` (source, source_size, weight > 0), one row per source, with
    each source's ``target``. Targets add up to the sum of all sizes.

    A source's mark is the level, in units per weight, at which it reaches
    ``most`` times its size. It is held there if bringing every source to that
    level, or to its own mark if lower, takes no more than there is; the
    others share what is left by weight.
    """
    limit = F.lit(float(most)) * F.col("source_size")
    everywhere, up_to_mark = Window.partitionBy(), Window.orderBy("_mark")
    marked = (totals.withColumn("_mark", limit / F.col("weight"))
              .withColumn("_total", F.sum("source_size").over(everywhere))
              .withColumn("_free", F.sum("weight").over(everywhere)
                          - F.sum("weight").over(up_to_mark))
              .withColumn("_held", F.sum(limit).over(up_to_mark)
                          + F.col("_mark") * F.col("_free") <= F.col("_total")))
    held = F.sum(F.when(F.col("_held"), limit)).over(everywhere)
    free = F.sum(F.when(~F.col("_held"), F.col("weight"))).over(everywhere)
    level = F.try_divide(F.col("_total") - F.coalesce(held, F.lit(0.0)), free)
    return marked.select(*totals.columns, F.when(F.col("_held"), limit)
                         .otherwise(level * F.col("weight")).alias("target"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources``, one row each, with a ``weight`` from the repeating list
    ``weights``, dealt in code-point order of ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(place, F.lit(len(weights))) + 1).cast("int")))


def _mixed(docs: DataFrame, weights: tuple[float, ...], most: float, key: str, text: str,
           source: str, seed: int) -> tuple[DataFrame, list[Column]]:
    """``docs`` with numbers for column names, so that they clash with nothing,
    and the size, source_size, target and copies of every row; and the columns
    that give it its own names back.

    Sampling only needs a narrow table of keys, sources and sizes. Texts are
    moved once, when rows are joined with their copies.
    """
    spark = docs.sparkSession
    names = docs.columns
    plain = docs.toDF(*map(str, range(len(names))))
    own = [F.col(f"`{names.index(c)}`") for c in (key, source, text)]
    # Rows with equal keys, sources and texts are one address, of 128 bits.
    plain = plain.withColumns({"_a": F.xxhash64(*own), "_b": F.xxhash64(F.lit(1), *own)})
    path = scratch_dir(spark, "sizes")
    size = F.coalesce(F.regexp_count(own[2], F.lit(WORD)), F.lit(0)).cast("long")
    (plain.select("_a", "_b", own[1].alias("source"), size.alias("size"))
     .groupBy("_a", "_b", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
     .write.parquet(path))
    sized = spark.read.parquet(path)
    # How many documents of each size a source has; far fewer rows than documents.
    sizes = sized.groupBy("source", "size").agg(F.sum("rows").alias("_n"))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("_n")).alias("source_size"))
    goals = targets(cycled_weights(totals, weights), most).withColumnRenamed("source", "_goal")
    smaller = (Window.partitionBy("source").orderBy("size")
               .rowsBetween(Window.unboundedPreceding, -1))
    steps = (sizes.withColumn("_smaller", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
             .join(goals, F.col("source").eqNullSafe(F.col("_goal")))
             .select(F.col("source").alias("_of"), F.col("size").alias("_of_size"),
                     "_smaller", "source_size", "target"))
    numbered = number_within(sized, ["source", "size"], "_a", "_number", "rows").join(
        steps, F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_of_size")))
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(STARTS)) / F.lit(STARTS)
    places = numbered.select(
        F.col("_a").alias("_c"), F.col("_b").alias("_d"), "size", "source_size", "target",
        start.alias("_start"), (F.col("_smaller") + F.col("_number")).alias("_first"))
    # Equal rows take the places of their address one after the other.
    again = F.row_number().over(Window.partitionBy("_a", "_b").orderBy("_a")) - 1
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    before = F.col("_first") + F.col("_again")
    passed = (F.floor(F.col("_start") + each * (before + 1))
              - F.floor(F.col("_start") + each * before))
    made = (plain.join(places, (F.col("_a") == F.col("_c")) & (F.col("_b") == F.col("_d")))
            .withColumn("_again", again)
            .withColumn("copies", F.least(passed, F.ceil(each)).cast("int")))
    return made, [F.col(f"`{i}`").alias(name) for i, name in enumerate(names)]


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0,
        key: str = "doc_id", text: str = "text", source: str = "source",
        seed: int = 7) -> DataFrame:
    """``docs`` with its size in words, the size and target of its source, and
    the number of ``copies`` the mix takes of it (0 to ``most``, rounded up).

    A null or blank text has size 0 and does not influence the mix. A null
    source is a source of its own. Repeated rows count and are sampled each on
    their own. The same rows give the same mix, whatever their order. Columns
    of ``docs`` named size, source_size, target or copies are replaced.
    """
    mixed, own = _mixed(docs, weights, most, key, text, source, seed)
    made = ("size", "source_size", "target", "copies")
    return mixed.select(*[c for c, n in zip(own, docs.columns) if n not in made], *made)


def repeated(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0,
             key: str = "doc_id", text: str = "text", source: str = "source",
             seed: int = 7) -> DataFrame:
    """Each row of ``docs`` as often as ``mix`` takes it, with all its columns."""
    mixed, own = _mixed(docs, weights, most, key, text, source, seed)
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*own))
