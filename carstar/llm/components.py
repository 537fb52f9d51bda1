"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstar.session import checkpoint_dir

#: Edges for each task. Tasks of a few edges would each leave shuffle files at every step.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops don't matter, and
    rows with a null are left out. Each step hangs the larger neighbours of every node on its
    smallest neighbour, then does the same with its smaller ones. Components turn into stars
    after about log(n) steps, without a node ever gathering its neighbours in one row. Steps
    are checkpointed, so a lost executor costs one step.
    """
    checkpoint_dir(edges.sparkSession)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    edges = _ordered(edges).checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        tasks = max(cores, now[0] // EDGES_PER_TASK)
        edges = _hang_smaller(_hang_larger(edges.coalesce(tasks), tasks), tasks).checkpoint()
    stars = edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("root"))
    return stars.distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges as ``a`` < ``b``, each once."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _hang_larger(edges: DataFrame, tasks: int) -> DataFrame:
    """Joins the larger neighbours of each node to the least of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _ordered(edges.join(least, "a").select(F.col("least").alias("a"), "b").coalesce(tasks)).coalesce(tasks)


def _hang_smaller(edges: DataFrame, tasks: int) -> DataFrame:
    """Joins each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    ends = edges.join(least, "b").select("least", F.explode(F.array("a", "b")).alias("b"))
    return _ordered(ends.select(F.col("least").alias("a"), "b").coalesce(tasks)).coalesce(tasks)
