"""The composite jobs: all nine reports in one run, and the whole migration end to end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.plans.derived import DERIVED
from reelshift.plans.migrate import migrate_all
from reelshift.plans.mutations import short_film_purge, staff_password_reset, store_opening
from reelshift.plans.reports import (
    customer_list_preview,
    distinct_films_per_store,
    inventory_count,
    revenue_per_staff,
    top_actors,
    top_categories,
    top_renters,
    top_spenders,
    top_titles,
)
from reelshift.sources.store import TableStore
from reelshift.sources.tables import KeyedTargets, Source, tables

# Source tables the suite reads from their migrated targets.
MIGRATED_SOURCES = {
    "film": "film",
    "inventory": "inventory",
    "rental": "rental",
    "payment": "payment",
    "patron": "customer",
    "staff": "staff",
}


def _as_lines(step: str, item: str | None, df: DataFrame) -> DataFrame:
    """A result as (step, item, detail) rows, each row's values as one JSON object."""
    item_col = F.lit(item) if item is not None else F.col(df.columns[0]).cast("string")
    return df.select(
        F.lit(step).alias("step"), item_col.alias("item"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("detail")
    )


def rental_report_suite(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Answer reports 4a-4i in one run: (step, item, detail) with each result row as JSON.

    Like the reports of the migrated database, they read the store: 4a-4f aggregate the
    migrated keyed targets (no version collapse needed), 4g-4i read the stored derived
    tables. A store without them is filled by a migration first. Actor ids are UUIDs in
    the targets, so 4c counts the source links.
    """
    store = store or TableStore.fresh(spark, "suite")
    given = tables(spark, source)
    missing = [t for s, t in MIGRATED_SOURCES.items() if given.has(s) and not store.is_filled(t)]
    missing += [t for t in DERIVED if not store.is_filled(t)]
    if missing:
        migrate_all(spark, source, store, only=missing)
    src = KeyedTargets(spark, source, store, MIGRATED_SOURCES)
    reports = [
        ("4a inventory_count", inventory_count(spark, src)),
        ("4b distinct_films_per_store", distinct_films_per_store(spark, src)),
        ("4c top_actors", top_actors(spark, src)),
        ("4d revenue_per_staff", revenue_per_staff(spark, src)),
        ("4e top_renters", top_renters(spark, src)),
        ("4f top_spenders", top_spenders(spark, src)),
        ("4g top_titles", top_titles(spark, source, store=store)),
        ("4h top_categories", top_categories(spark, source, store=store)),
        ("4i customer_list_preview", customer_list_preview(spark, source, store=store)),
    ]
    return reduce(DataFrame.unionByName, [_as_lines(step, None, df) for step, df in reports])


def end_to_end_run(
    spark: SparkSession,
    source: Source,
    *,
    password_changes: DataFrame,
    opening: dict,
    bound: int = 60,
    store: TableStore | None = None,
) -> DataFrame:
    """Migrate, report, reset staff passwords, open a store and move all stock, purge, verify.

    ``password_changes`` holds (staff_id, password); ``opening`` holds the keyword
    arguments of ``store_opening``. Every step writes into one store; the result lists
    each step's outcome as (step, item, detail). Passwords are never part of the result:
    the reset step reports only which staff ids now hold the password they were given.
    """
    store = store or TableStore.fresh(spark, "end-to-end")
    counts = migrate_all(spark, source, store)
    suite = rental_report_suite(spark, source, store)
    changes = password_changes.select("staff_id", "password")
    staff = staff_password_reset(spark, source, changes, store=store)
    reset = staff.join(changes.withColumnRenamed("password", "_given"), "staff_id").select(
        "staff_id", (F.col("password") == F.col("_given")).alias("reset")
    )
    opened = store_opening(spark, source, store=store, **opening)
    purge = short_film_purge(spark, source, bound, store=store)
    parts = [
        _as_lines("migrate", None, counts),
        suite,
        _as_lines("5a staff_password_reset", None, reset),
        _as_lines("5b store_opening", None, opened),
        _as_lines("6 short_film_purge", None, purge),
    ]
    return reduce(DataFrame.unionByName, parts)
