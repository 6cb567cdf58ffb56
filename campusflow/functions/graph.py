"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import work_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge to another: node, component (its smallest node).

    Edges are rewritten to stars round after round: first larger neighbours are linked to a
    node's smallest neighbour, then smaller ones, until nothing changes. Long chains shorten
    by a factor each round, there is no limit to the rounds, and no task gathers the
    neighbours of a node. Edges with a null end are left out.
    """
    work_dir(edges.sparkSession)
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    before, now = None, state(stars)
    while now != before:
        both = stars.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v"))))
        stars = larger.join(least, "u").select(smaller).filter("u != v").distinct().checkpoint()
        before, now = now, state(stars)
    named = F.inline(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("component")),
                             F.struct(F.col("v").alias("node"), F.col("v").alias("component"))))
    return stars.select(named).distinct()
