"""Running values over long series, split into parts so that no series is one task.

A window over a whole series (a customer's rentals, a store's hours) lets one task sort all
of it, and a house account or a busy store then holds up the job. Here each series is cut
into parts, such as days: a window runs within each part, one value per part is carried over
from the parts before, and both are put together. Only the parts' values, one row each, meet
in a series' own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carried(parts: DataFrame, series: str, part: str, value: Column) -> DataFrame:
    """``value`` over all earlier parts of each series, as column ``_carried``."""
    earlier = Window.partitionBy(series).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(series, part, value.over(earlier).alias("_carried"))


def running_sum(rows: DataFrame, series: str, part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` from the start of the series up to each row, as ``name``.

    ``part`` must rise with ``order`` and be, like ``series``, never null.
    """
    totals = rows.groupBy(series, part).agg(F.sum(value).alias("_total"))
    before = _carried(totals, series, part, F.sum("_total"))
    within = Window.partitionBy(series, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("_within", F.sum(value).over(within)).join(before, [series, part])
    return summed.withColumn(name, F.col("_within") + F.coalesce("_carried", F.lit(0))).drop("_within", "_carried")


def latest_before(rows: DataFrame, series: str, part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with the latest ``value`` that is not null, from the series' start up to each row, as ``name``.

    ``part`` must rise with ``order``, and ``value`` too, where it is not null.
    """
    last = rows.groupBy(series, part).agg(F.max(value).alias("_latest"))
    before = _carried(last, series, part, F.max("_latest"))
    within = Window.partitionBy(series, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_within", F.last(value, ignorenulls=True).over(within)).join(before, [series, part])
    return found.withColumn(name, F.coalesce("_within", "_carried")).drop("_within", "_carried")
