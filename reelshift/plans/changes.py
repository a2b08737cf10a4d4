"""Bringing an earlier migration up to date with the source rows that are newer than it.

The store remembers for each target up to which time it holds the source's rows, together
with the snapshot it was recorded for. A run reads only what is newer (the time filter
reaches the Parquet scan), lets the new rows take their keys, and moves the time forward
in the same step that makes the target current. So a run that stops half-way is simply
run again, and a run without newer rows writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.operators.keyed import overwrite_keys
from reelshift.plans.migrate import TARGETS, converted
from reelshift.schema import SOURCES
from reelshift.session import fresh_folder
from reelshift.sources.store import TableStore, run_concurrently, write_scratch
from reelshift.sources.tables import Source, Tables, tables


def _rows_of(src: Tables, target: str, condition: Column) -> DataFrame:
    """The source rows of a target that meet ``condition``, in target form, one per key."""
    source = TARGETS[target].source
    return converted(Tables(src.spark, {source: src[source].filter(condition)}, strict=True), target)


def migrate_until(spark: SparkSession, source: Source, store: TableStore, moment: dt.datetime) -> None:
    """Migrate the rows of every target that are older than ``moment``, replacing what it held.

    Rows without a time count as older.
    """
    src = tables(spark, source, strict=True)
    last = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1) - 1

    def load(name: str) -> None:
        order = F.col(SOURCES[TARGETS[name].source].order)
        rows = _rows_of(src, name, order.isNull() | (order <= F.timestamp_micros(F.lit(last))))
        store.publish({name: store.stage(name, rows, TARGETS[name].key)}, loaded={name: last})

    run_concurrently(spark, {n: (lambda n=n: load(n)) for n, t in TARGETS.items() if src.has(t.source)})


def migrate_changes(spark: SparkSession, source: Source, store: TableStore) -> DataFrame:
    """Load every target's newer source rows; returns (table_name, inserted_rows, updated_rows, row_count).

    A row is newer if its time (``last_update``, of payments ``payment_date``) lies after the
    one the store remembers for the target; a target without one takes every row. New keys
    count as inserted and held ones as updated, whether or not a value differs. Keys are never
    removed. Running again without newer rows changes nothing and reports zeros.
    """
    src = tables(spark, source, strict=True)

    def load(name: str) -> tuple[str, int, int, int]:
        target, until = TARGETS[name], store.loaded_until(name)
        order = F.col(SOURCES[target.source].order)
        newer = order > F.timestamp_micros(F.lit(until)) if until is not None else F.lit(True)
        last = src[target.source].filter(newer).agg(F.unix_micros(F.max(order))).first()[0]
        held = store.read(name) if store.is_filled(name) else None
        if last is None:
            return name, 0, 0, held.count() if held is not None else 0
        rows = write_scratch(spark, _rows_of(src, name, newer), fresh_folder(spark, f"changes-{name}"))
        key, updated = list(target.key), 0
        if held is not None:
            updated = held.select(*key).join(rows.select(*key), key, "left_semi").count()
        whole = overwrite_keys(held, rows, key) if held is not None else rows
        store.publish({name: store.stage(name, whole, key)}, loaded={name: last})
        return name, rows.count() - updated, updated, store.read(name).count()

    jobs = {n: (lambda n=n: load(n)) for n, t in TARGETS.items() if src.has(t.source)}
    counts = list(run_concurrently(spark, jobs).values())
    return spark.createDataFrame(counts, "table_name string, inserted_rows bigint, updated_rows bigint, row_count bigint")


def changes_sql(moment: str) -> str:
    """DuckDB SQL for the report of a run after a migration of what is older than ``moment``."""
    parts = []
    for name, target in TARGETS.items():
        source = SOURCES[target.source]
        new = f"{source.order} >= TIMESTAMP '{moment}'"
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) FILTER (changed AND NOT held) AS inserted_rows,"
            f" count(*) FILTER (changed AND held) AS updated_rows, count(*) AS row_count"
            f" FROM (SELECT coalesce(bool_or({new}), false) AS changed, bool_or({source.order} IS NULL OR NOT {new}) AS held"
            f" FROM {source.name} GROUP BY {', '.join(source.key)})"
        )
    return "\nUNION ALL\n".join(parts)
