"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import workspace


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: every node sends its neighbours to the least node it knows of.

    ``both_ways`` moves the larger neighbours of each node, otherwise the smaller ones
    and the node itself.  Neither step changes which nodes are connected.
    """
    ways = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = ways.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    moved = ways.join(least, F.col("a") == F.col("node"))
    if both_ways:
        out = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Links shrink towards stars around the least nodes, in a number of rounds that grows with
    the logarithm of the longest chain.  Each round is written to the shared folder.
    """
    folder = workspace.run_folder(links.sparkSession, job)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b"))
    now, before, k = workspace.materialize(now.distinct(), f"{folder}/0"), None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, k = state, k + 1
        now = workspace.materialize(_point_to_least(_point_to_least(now, True), False), f"{folder}/{k}")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
