"""Connected components of an undirected graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.shared import stored


def _starred(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node ``a`` on the smallest node among them and ``a``.

    With ``both_ways`` edges count in both directions and only larger neighbours
    move; otherwise each edge points from its larger node to its smaller one.
    """
    if both_ways:
        edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    moved = moved.where("b > a").select("b", "least") if both_ways else moved.select("b", "least").union(least.select(F.col("a").alias("b"), "least"))
    return moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of ``edges`` (a, b) the smallest node it is connected with.

    Alternates between moving larger and smaller neighbours to the local
    minimum until all edges are stars. Each round's edges are written, so a lost
    executor costs one reread, and no node's neighbours are ever gathered.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        edges = stored(_starred(_starred(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
