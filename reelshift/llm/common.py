"""Shared steps: table reads, durable intermediates, learning folds, linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.session import fresh_folder

TEXT_BYTES = 2 << 20  # texts that a worker treats at once


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage with files that outlive any executor, so a lost executor costs
    only its running tasks, and an iterative job's plan stays short.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str | Column, parts: int) -> Column:
    """A row's fold, 0 to parts - 1: the CRC-32 of its key's decimal text."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % parts


def filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], added: Sequence[str]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns unchanged.

    ``added`` names the columns that ``judge`` adds; columns of ``docs`` with these names are set
    aside while it runs.
    """
    aside = {c: f"__own_{c}" for c in docs.columns if c in added}
    return judge(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def in_parts(batch: pa.RecordBatch, most_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``most_bytes``, one row at least; whole without a limit."""
    rows = batch.num_rows
    if most_bytes and batch.nbytes > most_bytes:
        rows = max(1, rows * most_bytes // batch.nbytes)
    return (batch.slice(at, rows) for at in range(0, max(1, batch.num_rows), max(1, rows)))


def map_batches(
    df: DataFrame, function: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]], schema: str,
    most_bytes: int | None = None,
) -> DataFrame:
    """Run ``function`` over a partition's Arrow batches, each a dict of column lists.

    Spark counts the rows of a batch, not their size. For functions that treat rows one by one,
    ``most_bytes`` cuts batches, so that a worker holds few long texts as Python objects at once.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(part.to_pydict() for batch in batches for part in in_parts(batch, most_bytes)):
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return df.mapInArrow(run, schema)


def linked_groups(nodes: DataFrame, links: DataFrame, node: str = "node", purpose: str = "groups") -> DataFrame:
    """The smallest node reachable from each node over undirected links: (node, root).

    ``links`` has columns (a, b); nodes without a link are their own root. Alternates the
    large-star and small-star steps of Kiveris et al. (2014): every step only regroups
    links by one end, so links shrink to stars in a number of steps that grows with the
    logarithm of the longest chain. No links or groups reach the driver, just a count of
    those still changing. A node with very many links is one aggregated minimum per map
    task, never one task's list.
    """
    both = links.filter("a != b")
    edges = saved(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), purpose)
    while True:
        # Large star: link each larger neighbour of a node to the node's smallest neighbour.
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = saved(
            around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(),
            purpose,
        )
        # Small star: link a node and its smaller neighbours to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        stars = large.join(least, "a")
        small = stars.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = saved(small.filter("a != b").distinct(), purpose)
        # Done when every link points at a node that has no smaller neighbour and no node has two.
        loose = after.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").limit(1).count()
        loose = loose or after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        edges = after
        if not loose:
            break
    return nodes.select(F.col(node).alias("a")).join(edges, "a", "left").select(
        F.col("a").alias(node), F.coalesce("b", "a").alias("root")
    )
