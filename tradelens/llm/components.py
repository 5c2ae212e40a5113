"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import discard, written


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (src, dst; both whole numbers).
    component is the smallest node that is reachable.

    Nodes are joined to the smallest node around them, in two alternating steps:
    larger neighbours first, then smaller ones. The edges become stars around the
    components' smallest nodes after a few rounds, even for long chains, and their
    number never grows. Minima are summed up before they are shuffled, and a node with
    very many neighbours meets its one minimum in a join that Spark can split.
    """
    down = written(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                   .where("src > dst").distinct(), "links")
    mark = _mark(down)
    while True:
        before = down
        both = down.union(down.select("dst", "src"))
        minima = written(both.groupBy("src").agg(F.min("dst").alias("near"))
                         .select("src", F.least("src", "near").alias("near")), "link-minima")
        # Larger neighbours go to the smallest node around.
        down = (both.where("dst > src").join(minima, "src")
                .select(F.col("dst").alias("src"), F.col("near").alias("dst")).where("src > dst").distinct())
        # Then a node's smaller neighbours go to the smallest of them, as does the node.
        least = down.groupBy("src").agg(F.min("dst").alias("near"))
        moved = down.join(least, "src").select(F.col("dst").alias("src"), F.col("near").alias("dst")).where("src > dst")
        down = written(least.select("src", F.col("near").alias("dst")).union(moved).distinct(), "links")
        discard(before, minima)
        last, mark = mark, _mark(down)
        if mark == last:
            break
    roots = down.select(F.col("dst").alias("node")).distinct()
    return (down.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
