"""Top-k and ranking.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as TakeOrderedAndProject: each
partition keeps its own best k rows and only those reach the final merge, so the cost
does not depend on how many rows tie or how skewed the metric is. Ranks are numbered
after the limit, on at most k rows, so the single-partition window adds no shuffle of
the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order (fewer if there are fewer rows)."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows numbered 1..k in that order; tied rows get different numbers."""
    top = top_k(df, order, k)
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *[c for c in top.columns])


def in_report_order(df: DataFrame, *order: Column) -> DataFrame:
    """A result of at most k rows in report order, sorted in one partition (no range shuffle)."""
    return df.coalesce(1).sortWithinPartitions(*order)
