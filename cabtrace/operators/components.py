"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``: bigint) with the smallest node they reach.

    Every round links each node's neighbours to the smallest of them, first upwards, then
    downwards, until nothing changes; the number of rounds grows with the logarithm of the
    longest path. Rounds are cut by reliable checkpoints, and only a row count and a
    checksum reach the driver. Returns ``node``, ``component`` for every node but the
    smallest of each component. Nodes without links don't appear.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        seen = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
        if not seen.n or seen == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = seen
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            large.join(least, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .union(least)
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
