"""Connected components of a graph given as an edge table, for ids of any sortable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.lake import shared_root


def materialise(df: DataFrame) -> DataFrame:
    """Compute once into the cluster's shared checkpoint folder, from where lost tasks read it again."""
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``a``-``b``: ``id`` and its smallest reachable ``component``.

    Ids that are the smallest of their component, or have no edge, are not listed. Each round hangs
    every neighbour from the smallest one known (first the larger neighbours, then the smaller), and
    only minima per id are shuffled ahead of the joins, so an id with very many edges is no hot spot.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    links, seen = materialise(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen or now[0] == 0:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialise(smaller.union(least.select("u", F.col("m").alias("v"))).distinct())
