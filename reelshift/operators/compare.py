"""Multiset comparison of two results with the same columns.

NULL equals NULL throughout, as in grouping. For counts, both sides are tagged, unioned
and grouped by every column in one shuffle; per distinct row the two tallies give how
many copies exist on one side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counted(source: DataFrame, target: DataFrame) -> DataFrame:
    cols = source.columns
    if sorted(cols) != sorted(target.columns):
        raise ValueError(f"sides differ in columns: {cols} vs {target.columns}")
    both = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    return both.groupBy(*cols).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))


def one_sided_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows found on one side only, with multiplicity, tagged ``side`` source_only/target_only.

    Uses ``exceptAll`` in both directions: it replicates surplus copies lazily, so a row
    repeated very many times is never materialised as one large value.
    """
    cols = source.columns
    if sorted(cols) != sorted(target.columns):
        raise ValueError(f"sides differ in columns: {cols} vs {target.columns}")
    target = target.select(*cols)
    src_only = source.exceptAll(target).select(F.lit("source_only").alias("side"), *cols)
    tgt_only = target.exceptAll(source).select(F.lit("target_only").alias("side"), *cols)
    return src_only.unionByName(tgt_only)


def one_sided_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source_rows, target_rows, source_only and target_only counts."""
    counted = _counted(source, target)
    return counted.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_t"), F.lit(0))), F.lit(0)).cast("bigint").alias("source_only"),
        F.coalesce(F.sum(F.greatest(F.col("_t") - F.col("_s"), F.lit(0))), F.lit(0)).cast("bigint").alias("target_only"),
    )
