"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import staged


def _hung_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace the edges (a, b) around each node by edges to the smallest of its neighbours and itself.

    With ``larger_only`` the node's larger neighbours are hung on it, seen from
    both ends of each edge; otherwise the node and its smaller neighbours are.
    """
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    hung = edges.join(least, "a")
    if larger_only:
        hung = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes of ``edges`` (a, b): the smallest node that each is connected with.

    Nodes can be of any type with an order. Long chains halve in every round. Each
    round is written to the shared folder, so a lost executor costs one reread,
    and no node's neighbours are gathered in one place.
    """
    smaller = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = edges.where("a = b").select("a", "b").distinct()
    edges, before = staged(smaller.where("a <> b").distinct(), "edges"), None
    while True:
        edges = staged(_hung_on_least(_hung_on_least(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.union(edges.select("b", "b").distinct()).union(alone)
    return stars.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
