"""Set-based mutations of the migrated tables: updates, inserts, a store opening, deletes.

Every mutation is a transformation from the current snapshot to a new one, written to a
new folder and published through the table store; the inputs are never changed in
place. Mutations that touch several tables (a store opening, a cascading delete) publish
all of their tables in one manifest, so readers see all changes or none.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.operators.delete import cascade_doomed, matches, remove_keys
from reelshift.operators.keyed import apply_changes
from reelshift.plans.common import LATEST, keyed
from reelshift.plans.migrate import TARGETS, converted, create_tables, migrate_table
from reelshift.schema import PURGE_EDGES, PURGE_EDGES_WITH_PAYMENTS, SOURCES, Edge
from reelshift.sources.store import TableStore, run_concurrently, write_scratch
from reelshift.sources.tables import Source, tables


def migrated(spark: SparkSession, source: Source, store: TableStore, name: str) -> DataFrame:
    """The stored target ``name``, migrating it from ``source`` first if the store lacks it."""
    if store.is_filled(name):
        return store.read(name)
    if name not in TARGETS or not tables(spark, source).has(TARGETS[name].source):
        create_tables(store, [name])
        return store.read(name)
    return migrate_table(spark, source, name, store)


def _current(spark: SparkSession, source: Source, store: TableStore, name: str) -> DataFrame:
    """The stored target ``name``, or what migrating it would store; writes nothing."""
    return store.read(name) if store.is_filled(name) else converted(tables(spark, source, strict=True), name)


def _migrated_many(spark: SparkSession, source: Source, store: TableStore, names: Sequence[str]) -> dict[str, DataFrame]:
    """Several stored targets; those the store lacks are migrated as concurrent jobs."""
    missing = [n for n in names if not store.is_filled(n)]
    run_concurrently(spark, {n: (lambda n=n: migrated(spark, source, store, n)) for n in missing})
    return {n: store.read(n) for n in names}


# -- updates and inserts ------------------------------------------------------------------


def update_by_key(
    spark: SparkSession,
    source: Source,
    table: str,
    changes: DataFrame,
    insert_missing: bool = True,
    store: TableStore | None = None,
) -> DataFrame:
    """Set the columns named by ``changes`` for its keys in a migrated table and write it.

    Returns the whole updated table as read back from storage.
    """
    store = store or TableStore.fresh(spark, f"update-{table}")
    current = migrated(spark, source, store, table)
    key = store.key(table)
    return store.write(table, apply_changes(current, changes, key, insert_missing), key)


def insert_rows(
    spark: SparkSession, source: Source, table: str, rows: DataFrame, store: TableStore | None = None
) -> DataFrame:
    """Insert rows naming some columns: new keys are added, existing keys get the named columns."""
    return update_by_key(spark, source, table, rows, insert_missing=True, store=store)


def staff_password_reset(
    spark: SparkSession,
    source: Source,
    changes: DataFrame,
    insert_missing: bool = True,
    store: TableStore | None = None,
) -> DataFrame:
    """Set new passwords for the staff ids in ``changes`` (staff_id, password) and read them back.

    Passwords are opaque values: they are written exactly as given and never logged.
    """
    updated = update_by_key(spark, source, "staff", changes.select("staff_id", "password"), insert_missing, store)
    return updated.select("staff_id", "password")


# -- store opening ------------------------------------------------------------------------


def country_id_for(country: DataFrame, name: str) -> int:
    """The id of the country named exactly ``name``; the smallest if several; error if none."""
    found = country.filter(F.col("country") == F.lit(name)).agg(F.min("country_id").alias("id")).first()
    if found is None or found["id"] is None:
        raise LookupError(f"no country named {name!r}")
    return int(found["id"])


def open_store(
    spark: SparkSession,
    source: Source,
    *,
    country: str,
    city_id: int,
    city: str,
    address_id: int,
    address: str,
    store_id: int,
    manager_staff_id: int,
    postal_code: str | None = None,
    store: TableStore | None = None,
    extra: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a city in the named country, an address in it and a store at that address.

    The three rows are inserted as one unit (plus any tables in ``extra``); an unknown
    country fails before anything is written. Returns the new store's row with its address
    and city.
    """
    store = store or TableStore.fresh(spark, "open-store")
    country_id = country_id_for(_current(spark, source, store, "country"), country)
    current = _migrated_many(spark, source, store, ["country", "city", "address", "store"])
    cities, addresses, stores = current["city"], current["address"], current["store"]
    new_city = spark.createDataFrame([(city_id, city, country_id)], "city_id bigint, city string, country_id bigint")
    new_address = spark.createDataFrame(
        [(address_id, address, city_id, postal_code)],
        "address_id bigint, address string, city_id bigint, postal_code string",
    )
    new_store = spark.createDataFrame(
        [(store_id, manager_staff_id, address_id)], "store_id bigint, manager_staff_id bigint, address_id bigint"
    )
    frames = {
        "city": (apply_changes(cities, new_city, ["city_id"]), ["city_id"]),
        "address": (apply_changes(addresses, new_address, ["address_id"]), ["address_id"]),
        "store": (apply_changes(stores, new_store, ["store_id"]), ["store_id"]),
    }
    for name, df in (extra or {}).items():
        frames[name] = (df, store.key(name))
    store.write_together(frames)
    return (
        new_store.join(new_address.select("address_id", "address", "postal_code", "city_id"), "address_id")
        .join(new_city.select("city_id", "city", "country_id"), "city_id")
        .select("store_id", "manager_staff_id", "address_id", "address", "postal_code", "city_id", "city", "country_id")
    )


def relocate_inventory(inventory: DataFrame, store_id: int) -> DataFrame:
    """Every copy moved to one store; only store_id changes."""
    return inventory.withColumn("store_id", F.lit(store_id).cast("bigint"))


def relocate_all_inventory(
    spark: SparkSession, source: Source, store_id: int = 3, store: TableStore | None = None
) -> DataFrame:
    """Move every copy of the migrated inventory to ``store_id``, write it and read it back."""
    store = store or TableStore.fresh(spark, "relocate")
    inventory = migrated(spark, source, store, "inventory")
    return store.write("inventory", relocate_inventory(inventory, store_id), ["inventory_id"])


def store_ids(inventory: DataFrame, phase: str) -> DataFrame:
    return inventory.select(F.lit(phase).alias("phase"), "store_id").distinct()


def store_opening(
    spark: SparkSession,
    source: Source,
    *,
    country: str,
    city_id: int,
    city: str,
    address_id: int,
    address: str,
    store_id: int,
    manager_staff_id: int,
    postal_code: str | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Open a store in a new city of a named country and move every copy to it.

    City, address, store and the relocated inventory are written as one unit. Returns
    (phase, store_id): the distinct store ids of inventory before and after the move.
    """
    store = store or TableStore.fresh(spark, "store-opening")
    country_id_for(_current(spark, source, store, "country"), country)  # an unknown country stops here, before any write
    before = _migrated_many(spark, source, store, ["inventory", "country", "city", "address", "store"])["inventory"]
    open_store(
        spark,
        source,
        country=country,
        city_id=city_id,
        city=city,
        address_id=address_id,
        address=address,
        postal_code=postal_code,
        store_id=store_id,
        manager_staff_id=manager_staff_id,
        store=store,
        extra={"inventory": relocate_inventory(before, store_id)},
    )
    return store_ids(before, "before").unionByName(store_ids(store.read("inventory"), "after"))


# -- deletes ------------------------------------------------------------------------------


def short(bound: int = 60):
    return F.col("length") < F.lit(bound)


def delete_where(spark: SparkSession, source: Source, bound: int = 60, store: TableStore | None = None) -> DataFrame:
    """Delete migrated films shorter than ``bound``: write the kept films and the deleted ids.

    Returns (film_id, deleted) for every film; NULL length and exactly ``bound`` are kept.
    """
    store = store or TableStore.fresh(spark, "delete-where")
    films = migrated(spark, source, store, "film")
    doomed = matches(short(bound))
    store.write_together(
        {
            "film": (films.filter(~doomed), ["film_id"]),
            "deleted_film_ids": (films.filter(doomed).select("film_id"), ["film_id"]),
        }
    )
    return films.select("film_id", doomed.alias("deleted"))


def count_table(counts: Sequence[tuple[str, str, DataFrame | None]], metrics: Sequence[str]) -> DataFrame:
    """One row per table with one count column per metric, from (table, metric, rows) triples.

    Each count is a global aggregate; the union of them is pivoted into columns, so the
    whole table is one job and no product of the single-row counts is formed. A metric
    given as None, or absent for a table, counts 0.
    """
    parts = [
        rows.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), "n"
        )
        for table, metric, rows in counts
        if rows is not None
    ]
    wide = reduce(DataFrame.unionByName, parts).groupBy("table_name").pivot("metric", list(metrics)).agg(F.first("n"))
    order = list(dict.fromkeys(t for t, _, _ in counts))
    wide = wide.select(
        "table_name", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )
    return wide.join(
        wide.sparkSession.createDataFrame([(t, i) for i, t in enumerate(order)], "table_name string, _pos int"),
        "table_name",
    ).coalesce(1).sortWithinPartitions("_pos").drop("_pos")


def _purge(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    keys: dict[str, Sequence[str]],
    bound: int,
    edges: Sequence[Edge],
    store: TableStore,
    suffix: str = "",
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Doom short films and their descendants; write the reduced tables as one unit.

    The reduced tables are written as ``<table><suffix>``; tables no edge reaches are
    unchanged and not rewritten. Returns the doomed keys and the tables as they stand.
    """
    scratch = f"{store.root}/_work/cascade-{uuid.uuid4().hex}"
    doomed = cascade_doomed(spark, frames, keys, "film", short(bound), edges, scratch=scratch)
    out = {f"{n}{suffix}": (remove_keys(df, doomed[n], keys[n]), keys[n]) for n, df in frames.items() if n in doomed}
    out["deleted_film_ids"] = (doomed["film"], ["film_id"])
    store.write_together(out)
    kept = {n: store.read(f"{n}{suffix}") if n in doomed else df for n, df in frames.items()}
    return doomed, kept


def cascade_delete(spark: SparkSession, source: Source, bound: int = 60, store: TableStore | None = None) -> DataFrame:
    """Delete short films, their copies and those copies' rentals; list every key removed.

    Returns (table_name, key_id) per doomed key. Payments, actor links and orphans that
    existed before are not touched. The kept film, inventory and rental tables are written
    as one unit.
    """
    store = store or TableStore.fresh(spark, "cascade-delete")
    names = ["film", "inventory", "rental"]
    frames = _migrated_many(spark, source, store, names)
    keys = {n: list(TARGETS[n].key) for n in names}
    doomed, _ = _purge(spark, frames, keys, bound, PURGE_EDGES, store)
    parts = [
        doomed[n].select(F.lit(n).alias("table_name"), F.col(keys[n][0]).alias("key_id")) for n in names if n in doomed
    ]
    return reduce(DataFrame.unionByName, parts)


def cascade_delete_edges(
    spark: SparkSession,
    source: Source,
    bound: int = 60,
    edges: Sequence[Edge] = PURGE_EDGES_WITH_PAYMENTS,
    store: TableStore | None = None,
) -> DataFrame:
    """Cascade a short-film delete along ``edges`` until a round deletes nothing.

    The default chain runs film -> inventory -> rental -> payment. Each table is taken
    once per key (a rental's newest version). Returns (table_name, deleted_rows,
    kept_rows) for film, inventory, rental and payment, counted as distinct keys. The
    tables keep their source form (the payment's rental link is needed), so the reduced
    ones are written as ``<table>_kept`` and never replace migrated targets in ``store``.
    """
    store = store or TableStore.fresh(spark, "cascade-edges")
    src = tables(spark, source, strict=True)
    names = list(dict.fromkeys(["film", "inventory", "rental", "payment", *[e.child for e in edges]]))
    scratch = f"{store.root}/_work/once-{uuid.uuid4().hex}"
    # Finding the doomed keys and writing the kept rows both read these, each collapsed once.
    once = {n: (lambda n=n: write_scratch(spark, keyed(src, n), f"{scratch}/{n}")) for n in names}
    frames = run_concurrently(spark, once)
    keys = {n: list(SOURCES[n].key) for n in names}
    doomed, kept = _purge(spark, frames, keys, bound, edges, store, suffix="_kept")
    counts = []
    for n in names:
        counts += [(n, "deleted_rows", doomed.get(n)), (n, "kept_rows", kept[n])]
    return count_table(counts, ["deleted_rows", "kept_rows"])


def short_film_purge(spark: SparkSession, source: Source, bound: int = 60, store: TableStore | None = None) -> DataFrame:
    """Delete short films with their copies and rentals, write the three tables, then verify.

    Returns per table (film, inventory, rental): deleted_rows and kept_rows; residual_rows,
    kept films still shorter than ``bound``; and orphan_rows, kept children whose parent
    is gone (for rentals also copies without a film), all read back from storage.
    """
    from reelshift.plans.checks import orphan_copies, orphan_rentals_frame

    store = store or TableStore.fresh(spark, "purge")
    names = ["film", "inventory", "rental"]
    frames = _migrated_many(spark, source, store, names)
    keys = {n: list(TARGETS[n].key) for n in names}
    doomed, kept = _purge(spark, frames, keys, bound, PURGE_EDGES, store)
    counts = []
    for n in names:
        counts += [(n, "deleted_rows", doomed.get(n)), (n, "kept_rows", kept[n])]
    counts += [
        ("film", "residual_rows", kept["film"].filter(matches(short(bound)))),
        ("inventory", "orphan_rows", orphan_copies(kept["inventory"], kept["film"])),
        ("rental", "orphan_rows", orphan_rentals_frame(kept["rental"], kept["inventory"], kept["film"])),
    ]
    return count_table(counts, ["deleted_rows", "kept_rows", "residual_rows", "orphan_rows"])


DELETE_WHERE_SQL = f"SELECT film_id, coalesce(length < 60, false) AS deleted FROM {LATEST['film']}"

RELOCATE_INVENTORY_SQL = f"SELECT inventory_id, CAST(3 AS BIGINT) AS store_id, film_id FROM {LATEST['inventory']}"

# Doomed keys of the default purge: short films, their copies, those copies' rentals, their payments.
_DOOMED_SQL = f"""
WITH f AS {LATEST['film']}, i AS {LATEST['inventory']}, r AS {LATEST['rental']}, p AS {LATEST['payment']},
df AS (SELECT film_id FROM f WHERE length < 60),
di AS (SELECT inventory_id FROM i WHERE film_id IN (SELECT film_id FROM df)),
dr AS (SELECT rental_id FROM r WHERE inventory_id IN (SELECT inventory_id FROM di)),
dp AS (SELECT payment_id FROM p WHERE rental_id IN (SELECT rental_id FROM dr)),
kf AS (SELECT * FROM f WHERE film_id NOT IN (SELECT film_id FROM df)),
ki AS (SELECT * FROM i WHERE inventory_id NOT IN (SELECT inventory_id FROM di)),
kr AS (SELECT * FROM r WHERE rental_id NOT IN (SELECT rental_id FROM dr))
"""

CASCADE_DELETE_SQL = (
    _DOOMED_SQL
    + """SELECT 'film' AS table_name, film_id AS key_id FROM df
UNION ALL SELECT 'inventory', inventory_id FROM di
UNION ALL SELECT 'rental', rental_id FROM dr"""
)

CASCADE_DELETE_EDGES_SQL = (
    _DOOMED_SQL
    + """SELECT 'film' AS table_name, (SELECT count(*) FROM df) AS deleted_rows, (SELECT count(*) FROM kf) AS kept_rows
UNION ALL SELECT 'inventory', (SELECT count(*) FROM di), (SELECT count(*) FROM ki)
UNION ALL SELECT 'rental', (SELECT count(*) FROM dr), (SELECT count(*) FROM kr)
UNION ALL SELECT 'payment', (SELECT count(*) FROM dp), (SELECT count(*) FROM p) - (SELECT count(*) FROM dp)"""
)

SHORT_FILM_PURGE_SQL = (
    _DOOMED_SQL
    + """SELECT 'film' AS table_name, (SELECT count(*) FROM df) AS deleted_rows, (SELECT count(*) FROM kf) AS kept_rows,
  (SELECT count(*) FROM kf WHERE length < 60) AS residual_rows, 0 AS orphan_rows
UNION ALL SELECT 'inventory', (SELECT count(*) FROM di), (SELECT count(*) FROM ki), 0,
  (SELECT count(*) FROM ki WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM kf))
UNION ALL SELECT 'rental', (SELECT count(*) FROM dr), (SELECT count(*) FROM kr), 0,
  (SELECT count(*) FROM kr WHERE NOT EXISTS
     (SELECT 1 FROM ki JOIN kf USING (film_id) WHERE ki.inventory_id = kr.inventory_id))"""
)
