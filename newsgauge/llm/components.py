"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.support import WorkTables


def connected_components(links: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``) but the smallest of each component.

    ``component`` is the smallest id that can be reached.  Each step points
    neighbours at the smallest one around them, so long chains shrink quickly;
    the links stay as many at most, and no group is gathered in one place.
    """
    edges = tables.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    step = 0
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pointed = larger.where("a <> b").distinct()
        lowest = pointed.groupBy("a").agg(F.min("b").alias("m"))
        edges = tables.save(
            pointed.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", "m")).distinct(), f"{name}-{step + 1}")
        tables.drop(f"{name}-{step}")
        step += 1
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id either points at one smaller id or is pointed at, never both."""
    yes, no = F.lit(1), F.lit(0)
    roles = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), yes.alias("points"), no.alias("pointed_at")),
        F.struct(F.col("b").alias("id"), no.alias("points"), yes.alias("pointed_at")))))
    return (roles.groupBy("id").agg(F.sum("points").alias("points"), F.max("pointed_at").alias("pointed_at"))
            .where("points + pointed_at > 1").isEmpty())
