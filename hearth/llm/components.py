"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import checkpoint_dir


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just that one link, so that each component is a star around its least node."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("upper")), F.struct(F.col("v").alias("node"), F.lit(0).alias("upper")))
    nodes = edges.select(F.explode(ends).alias("e")).groupBy("e.node").agg(F.sum("e.upper").alias("upper"), F.count("*").alias("n"))
    return nodes.where("upper > 0 and n > 1").count() == 0


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node with a link; ``root`` is the smallest node of its component.

    Alternates the large-star and small-star steps: each node passes its neighbours
    the smallest node it knows, so paths shorten until every component is a star.
    Links that form stars from the start, as pairs do, need no round.
    A round is a few grouped minimums and joins over the links, and its result goes
    to the checkpoint folder. Self-links and nulls are ignored; no links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where((F.col(left) != F.col(right))).distinct().checkpoint())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = small.union(nearest).distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
