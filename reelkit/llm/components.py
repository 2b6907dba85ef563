"""Connected components of an undirected graph, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.session import scratch_dir


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, which ends its lineage."""
    path = scratch_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Joins every node's neighbours to the smallest of them and itself.

    With ``larger_only`` just the neighbours above the node move; otherwise
    just those below it, and the node with them."""
    both = links if not larger_only else links.union(links.select("b", "a"))
    near = both.toDF("node", "other")
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = near.join(least, "node")
    if larger_only:
        moved = moved.where(F.col("other") > F.col("node")).select("other", "least")
    else:
        moved = moved.select("other", "least").union(least.select("node", "least"))
    return moved.toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node on a link between unlike nodes;
    ``component`` is the smallest node reachable. ``links`` has two columns.

    Neighbours are joined to the smallest node around, alternately from above
    and from below, until every link points to its component's smallest node.
    The number of rounds grows with the logarithm of the graph's size. Minima
    are pre-aggregated, so a node with very many links costs no more than its
    rows. Links with a null end, loops and repeated links change nothing.
    """
    a, b = links.columns
    now = _kept(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                .distinct())
    state = None
    while True:
        new = now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if new == state:
            return now.toDF("node", "component").union(
                now.select("b", "b").distinct())
        state = new
        now = _kept(_to_smallest(_to_smallest(now, True), False))
