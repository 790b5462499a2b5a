"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is connected with: ``node, component``.

    ``edges`` has the columns ``a, b`` (long); direction, repeats and loops do
    not matter.  Nodes without an edge to another node are not returned.  Each
    round hangs neighbours under the smallest node known to be connected,
    which takes a number of rounds logarithmic in the longest chain, and
    stores the edges, so lineage stays short.
    """
    state = None
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "edges")
    while True:
        # Every node's larger neighbours move to its smallest neighbour ...
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # ... and so do its smaller ones, itself included.
        moved = moved.where("a > b").distinct()
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = stored(hung.union(least).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
