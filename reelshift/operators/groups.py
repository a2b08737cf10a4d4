"""Groups of records linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.session import fresh_folder
from reelshift.sources.store import write_scratch


def linked_groups(links: DataFrame, purpose: str = "groups") -> DataFrame:
    """(node, root) for every node of undirected ``links`` (a, b): the smallest node it is linked to.

    Links to itself are ignored, and nodes without others are left out. Each round links all
    neighbours of a node to the smallest of them, once for the larger neighbours and once for the
    smaller (the large and small stars of Kiveris et al., 2014), until every link leads to a
    root. The number of rounds grows with the logarithm of the longest chain, and a node of
    very many links is one minimum per map task, not one task's list.
    """
    spark = links.sparkSession
    keep = lambda df: write_scratch(spark, df.distinct(), fresh_folder(spark, purpose))
    edges = keep(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        around = edges.union(edges.select("b", "a"))
        smallest = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = keep(around.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        closer = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        edges = keep(large.join(smallest, "a").select(closer.alias("a"), F.col("least").alias("b")).filter("a != b"))
        unsettled = edges.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a")
        through = edges.select(F.col("b").alias("a")).distinct().join(edges.select("a"), "a", "left_semi")
        if unsettled.union(through).isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
