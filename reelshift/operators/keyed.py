"""Keyed-table operators: one row per key, upserts and partial updates.

A keyed table holds one row per key. Incoming rows are first collapsed to that shape:

- a NULL key fails the job;
- exact repeats collapse;
- several different rows of one key resolve to the one with the greatest order value,
  or fail the job when no order column is given.

The checks run inside the plan (``raise_error``), so they cost no extra pass over the data.
Collapsing is a window partitioned by the key; Spark's window group limit keeps only the
best row per key on the map side, so repeated keys are thinned before the shuffle and a
key with many versions does not grow the shuffled data. Where versions tied on the order
value are known to be identical and every column is fixed-width, a hash aggregate with
``max_by`` does the same without sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

#: The most changes that are broadcast to the table they change.
BROADCAST_ROWS = 10_000

_FIXED = (
    BooleanType,
    ByteType,
    ShortType,
    IntegerType,
    LongType,
    FloatType,
    DoubleType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def fixed_width(t: DataType) -> bool:
    """Types a hash aggregate can keep in its buffer (no strings, arrays or wide decimals)."""
    return isinstance(t, _FIXED) or (isinstance(t, DecimalType) and t.precision <= 18)


def _orderable(df: DataFrame, names: Sequence[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [n for n in names if not isinstance(types[n], MapType)]


def reject_null_keys(df: DataFrame, key: Sequence[str], what: str = "row") -> DataFrame:
    """Fail the job on a row with a NULL in any key column; otherwise pass rows through."""
    any_null = None
    for k in key:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    first = key[0]
    checked = F.when(any_null, F.raise_error(F.lit(f"{what} with a NULL key in {list(key)}"))).otherwise(F.col(first))
    return df.withColumn(first, checked.cast(df.schema[first].dataType))


def latest_per_key(df: DataFrame, key: Sequence[str], order: str | None = None, what: str = "row") -> DataFrame:
    """One row per key: the version with the greatest ``order`` value.

    Ties on the order value are broken by the remaining columns, so the choice is the same
    on every run and every task retry. Without ``order``, exact repeats collapse and two
    different rows for one key fail the job.
    """
    key = list(key)
    df = reject_null_keys(df, key, what)
    rest = [c for c in df.columns if c not in key and c != order]
    if order is None:
        return distinct_per_key(df, key, what)
    tiebreak = [F.col(c).desc_nulls_last() for c in _orderable(df, rest)]
    w = Window.partitionBy(*key).orderBy(F.col(order).desc_nulls_last(), *tiebreak)
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def latest_by_aggregate(df: DataFrame, key: Sequence[str], order: str, what: str = "row") -> DataFrame:
    """One row per key, the newest by ``order``, found by hash aggregation.

    Valid when rows that agree on the key and the order value are identical copies:
    each column takes its value from a row with the greatest order (``max_by``), and
    all such rows agree. The aggregate is partial on the map side and needs no sort,
    so a table with many versions per key is thinned before it is shuffled. Falls back
    to the window when a column cannot live in a hash-aggregate buffer.
    """
    key = list(key)
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in key and c != order]
    if not all(fixed_width(types[c]) for c in rest + [order]):
        return latest_per_key(df, key, order, what)
    df = reject_null_keys(df, key, what)
    aggs = [F.max_by(c, order).alias(c) for c in rest] + [F.max(order).alias(order)]
    return df.groupBy(*key).agg(*aggs).select(*df.columns)


def distinct_per_key(df: DataFrame, key: Sequence[str], what: str = "row") -> DataFrame:
    """One row per key where every key has a single distinct row; a key with two fails the job."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(key)
    body = F.struct(*[F.col(c) for c in _orderable(df, rest)])
    agg = df.groupBy(*key).agg(F.min(body).alias("_lo"), F.max(body).alias("_hi"), F.first(F.struct(*rest)).alias("_row"))
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    row = F.when(conflict, F.raise_error(F.lit(f"conflicting {what}s for one key in {key}"))).otherwise(F.col("_row"))
    return agg.select(*key, row.alias("_row")).select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def keyed_load(
    target: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    order: str | None = None,
    identical_ties: bool = False,
) -> DataFrame:
    """Load rows into a keyed table: incoming keys take the incoming row, other rows stay.

    ``identical_ties`` declares that incoming rows agreeing on key and order are copies,
    which lets the collapse run as a hash aggregate.
    """
    if identical_ties and order is not None:
        rows = latest_by_aggregate(incoming, key, order, "incoming row")
    else:
        rows = latest_per_key(incoming, key, order, "incoming row")
    if target is None:
        return rows
    return overwrite_keys(target, rows, key)


def overwrite_keys(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows`` (already one per key) replace the target rows with the same key; the rest stay."""
    rows = rows.select(*target.columns)
    kept = target.join(rows.select(*key), list(key), "left_anti")
    return kept.unionByName(rows)


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str], insert_missing: bool = True
) -> DataFrame:
    """Set the columns named by ``changes`` for its keys; unnamed columns keep their value.

    A named column takes the change's value, NULL included (a matched marker tells a
    NULL change from no change). A change for a key absent from the target adds a row,
    with unnamed columns NULL, when ``insert_missing`` is true, and is ignored otherwise
    (the behaviour of a SQL UPDATE). Identical repeated changes count once; two different
    changes for one key, or a NULL key, fail the job.

    Up to ``BROADCAST_ROWS`` changes, which are counted first, travel to the target's rows,
    so a small change set leaves the target unshuffled. More are joined as Spark sees fit.
    """
    key = list(key)
    unknown = [c for c in changes.columns if c not in target.columns]
    if unknown:
        raise ValueError(f"change set names unknown column(s) {unknown}")
    types = {f.name: f.dataType for f in target.schema.fields}
    named = [c for c in changes.columns if c not in key]
    ch = changes.select(*[F.col(c).cast(types[c]).alias(c) for c in changes.columns])
    ch = distinct_per_key(reject_null_keys(ch, key, "change"), key, "change")
    ch = ch.select(*key, *[F.col(c).alias(f"_new_{c}") for c in named], F.lit(True).alias("_matched"))
    few = changes.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    sent = F.broadcast if few else lambda df: df
    joined = target.join(sent(ch), key, "left")
    out: list[Column] = []
    for c in target.columns:
        if c in named:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    changed = joined.select(*out)
    if not insert_missing:
        return changed
    held = target.select(*key).join(sent(ch.select(*key)), key, "left_semi")
    values = [F.col(c) if c in key else F.col(f"_new_{c}") if c in named else F.lit(None).cast(types[c]) for c in target.columns]
    added = ch.join(sent(held), key, "left_anti").select(*[v.alias(c) for v, c in zip(values, target.columns)])
    return changed.unionByName(added)
