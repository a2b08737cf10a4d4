"""Set-based deletes: by predicate, and cascading along parent-child edges.

A delete never touches rows one at a time. The doomed keys of the start table are one
filter; each further level is a left-semi join of a child table with the keys doomed one
level up, and the kept rows are a left-anti join with everything doomed. References that
are NULL or name no parent never match an equi-join, so they never cascade, and orphans
that existed before stay as they are.

The cascade runs in rounds until a round dooms nothing new, so it also terminates on
graphs with cycles. Each round's new keys are written as a small table under the shared
working folder and read back, which cuts the lineage (a plan that grows with every
round) and lets a lost executor recompute from the last round rather than the start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.schema import Edge
from reelshift.session import fresh_folder
from reelshift.sources.store import write_scratch


def matches(predicate: Column) -> Column:
    """A predicate with NULL read as false: a row whose test is unknown is kept."""
    return F.coalesce(predicate, F.lit(False))


def split_by_predicate(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, deleted): rows where the predicate is not true, and rows where it is."""
    doomed = matches(predicate)
    return df.filter(~doomed), df.filter(doomed)


def cascade_doomed(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    start: str,
    predicate: Column,
    edges: Sequence[Edge],
    scratch: str | None = None,
) -> dict[str, DataFrame]:
    """Doomed keys per table: the start rows matching ``predicate``, then their descendants.

    ``tables`` hold one row per key. Only tables reached from ``start`` through ``edges``
    appear in the result.
    """
    scratch = scratch or fresh_folder(spark, "cascade")
    first = tables[start].filter(matches(predicate)).select(*keys[start]).distinct()
    first = write_scratch(spark, first, f"{scratch}/{start}/round-0")
    doomed: dict[str, DataFrame] = {start: first}
    frontier: dict[str, DataFrame] = {start: first}
    rnd = 0
    while frontier:
        rnd += 1
        reached: dict[str, DataFrame] = {}
        for e in edges:
            if e.parent not in frontier:
                continue
            parent_keys = frontier[e.parent].select(F.col(e.parent_key).alias(e.column))
            hit = tables[e.child].join(parent_keys, e.column, "left_semi").select(*keys[e.child])
            reached[e.child] = hit if e.child not in reached else reached[e.child].unionByName(hit)
        frontier = {}
        for name, cand in reached.items():
            cand = cand.distinct()
            if name in doomed:
                cand = cand.join(doomed[name], list(keys[name]), "left_anti")
            cand = write_scratch(spark, cand, f"{scratch}/{name}/round-{rnd}")
            if not cand.isEmpty():
                frontier[name] = cand
                doomed[name] = cand if name not in doomed else doomed[name].unionByName(cand)
    return doomed


def remove_keys(df: DataFrame, doomed: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose key is not doomed."""
    if doomed is None:
        return df
    return df.join(doomed.select(*key), list(key), "left_anti")
