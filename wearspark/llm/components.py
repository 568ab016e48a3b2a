"""Connected components of links that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearspark.llm.scratch import drop_saved, saved


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id that hangs below another hangs below that one only, and holds none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("times")).filter("hangs > 0 and times > 1").count() == 0


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows ``(id, root)`` for every id that has a link: root is the smallest id it can reach.

    Each round hangs neighbours below the smallest id they know, first the
    larger and then the smaller ones, until all links form stars. The number
    of rounds grows with the logarithm of the number of ids. Rounds are saved
    in shared storage. ``links`` is read several times, so it should be a stored
    table. Links to oneself are ignored; nulls are not allowed.
    """
    given = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b")
    edges = saved(_hang_smaller(_hang_larger(given)), "components")
    while not _all_stars(edges):
        before, edges = edges, saved(_hang_smaller(_hang_larger(edges)), "components")
        drop_saved(before)
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)
