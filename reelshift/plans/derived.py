"""The three derived report tables, built from the source tables.

They are snapshots: written once and stale after later deletes or moves until rebuilt
(``refresh_derived_tables``). They are built from the source tables, not from migrated
targets, because they need columns the targets drop (the phone, the categories).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.columns import notes_label, strict_full_name
from reelshift.plans.common import LATEST, keyed, latest_rentals
from reelshift.sources.store import TableStore, run_concurrently, write_scratch
from reelshift.sources.tables import KeyedTargets, Source, Tables, tables

CUSTOMER_LIST_DDL = (
    "id bigint, name string, address string, postal_code string, phone string, city string,"
    " country string, notes string, sid bigint"
)
TITLE_COUNTS_DDL = "title string, rental_count bigint"
CATEGORY_COUNTS_DDL = "category_name string, rental_count bigint"

DERIVED = {
    "customer_list": (CUSTOMER_LIST_DDL, ["id"]),
    "film_rental_count_by_title": (TITLE_COUNTS_DDL, ["title"]),
    "category_rental_count": (CATEGORY_COUNTS_DDL, ["category_name"]),
}


CUSTOMER_LIST_SQL = f"""
SELECT p.customer_id AS id, p.first_name || ' ' || p.last_name AS name, a.address, a.postal_code, a.phone,
       c.city, k.country, CASE WHEN p.activebool THEN 'active' ELSE '' END AS notes, p.store_id AS sid
FROM {LATEST['patron']} p JOIN {LATEST['address']} a USING (address_id)
JOIN {LATEST['city']} c USING (city_id) JOIN {LATEST['country']} k USING (country_id)
"""

TITLE_COUNTS_SQL = f"""
SELECT f.title, count(*) AS rental_count
FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id) JOIN {LATEST['film']} f USING (film_id)
GROUP BY f.title
"""

CATEGORY_COUNTS_SQL = f"""
SELECT c.category_name, count(*) AS rental_count
FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id)
JOIN {LATEST['film_category']} c USING (film_id)
GROUP BY c.category_name
"""


def customer_list_frame(src: Tables) -> DataFrame:
    """One flat row per patron whose address, city and country links all find rows."""
    patron = keyed(src, "patron", ["store_id", "first_name", "last_name", "address_id", "activebool"])
    address = keyed(src, "address", ["address", "city_id", "postal_code", "phone"])
    city = keyed(src, "city", ["city", "country_id"])
    country = keyed(src, "country", ["country"])
    chain = patron.join(address, "address_id").join(city, "city_id").join(country, "country_id")
    return chain.select(
        F.col("customer_id").alias("id"),
        strict_full_name("first_name", "last_name").alias("name"),
        "address",
        "postal_code",
        "phone",
        "city",
        "country",
        notes_label("activebool").alias("notes"),
        F.col("store_id").alias("sid"),
    )


def rentals_per_film(src: Tables) -> DataFrame:
    """Counted rentals per film_id: each rental once, via the copy of its newest version.

    Rentals are counted per copy before any join, so the joins see at most one row per
    copy instead of one per rental. Rentals of absent copies and copies without a film
    drop out here; the film itself need not exist.
    """
    per_copy = latest_rentals(src, ["inventory_id"]).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    copies = keyed(src, "inventory", ["film_id"]).filter(F.col("film_id").isNotNull())
    return per_copy.join(copies, "inventory_id").groupBy("film_id").agg(F.sum("n").alias("n"))


def title_rental_counts_frame(src: Tables, per_film: DataFrame | None = None) -> DataFrame:
    """Rentals per exact title; films sharing a title merge, unrented titles are absent."""
    films = keyed(src, "film", ["title"])
    return (
        (per_film if per_film is not None else rentals_per_film(src))
        .join(films, "film_id")
        .groupBy("title")
        .agg(F.sum("n").cast("bigint").alias("rental_count"))
    )


def category_rental_counts_frame(src: Tables, per_film: DataFrame | None = None) -> DataFrame:
    """Rentals per category name; a rental counts once in every category of its film."""
    cats = keyed(src, "film_category", ["category_name"])
    return (
        (per_film if per_film is not None else rentals_per_film(src))
        .join(cats, "film_id")
        .groupBy("category_name")
        .agg(F.sum("n").cast("bigint").alias("rental_count"))
    )


BUILDERS = {
    "customer_list": customer_list_frame,
    "film_rental_count_by_title": title_rental_counts_frame,
    "category_rental_count": category_rental_counts_frame,
}


def derived_builders(spark: SparkSession, src: Tables, store: TableStore) -> dict:
    """Builders of the three derived tables that share one pass over the rentals.

    Collapsing the rental versions is the costly step; it runs once, and its result
    (one row per film) is written under the store and read by both count tables.
    """
    per_film = write_scratch(spark, rentals_per_film(src), f"{store.root}/_work/rentals_per_film-{uuid.uuid4().hex}")
    return {
        "customer_list": lambda: customer_list_frame(src),
        "film_rental_count_by_title": lambda: title_rental_counts_frame(src, per_film),
        "category_rental_count": lambda: category_rental_counts_frame(src, per_film),
    }


def _build_and_write(spark: SparkSession, source: Source, name: str, store: TableStore | None) -> DataFrame:
    store = store or TableStore.fresh(spark, name)
    _, key = DERIVED[name]
    return store.write(name, BUILDERS[name](tables(spark, source, strict=True)), key)


def build_customer_list(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Build and store the flat customer list (key ``id``); returns the stored table."""
    return _build_and_write(spark, source, "customer_list", store)


def build_title_rental_counts(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Build and store rentals per title (key ``title``); returns the stored table."""
    return _build_and_write(spark, source, "film_rental_count_by_title", store)


def build_category_rental_counts(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Build and store rentals per category name (key ``category_name``); returns the stored table."""
    return _build_and_write(spark, source, "category_rental_count", store)


def write_derived(spark: SparkSession, src: Tables, store: TableStore, replace: bool) -> list[str]:
    """Rebuild all three derived tables into ``store``; upsert keeps keys the rebuild lacks."""
    from reelshift.operators.keyed import overwrite_keys

    builders = derived_builders(spark, src, store)

    def load(name: str, key: list[str]) -> None:
        rows = builders[name]()
        if not replace and store.has(name) and not store.is_empty_table(name):
            rows = overwrite_keys(store.read(name), rows, key)
        store.publish({name: store.stage(name, rows, key)})

    run_concurrently(spark, {name: (lambda name=name, key=key: load(name, key)) for name, (_, key) in DERIVED.items()})
    return list(DERIVED)


REFRESH_DERIVED_TABLES_SQL = f"""
SELECT 'customer_list' AS table_name, count(*) AS row_count FROM ({CUSTOMER_LIST_SQL})
UNION ALL SELECT 'film_rental_count_by_title', count(*) FROM ({TITLE_COUNTS_SQL})
UNION ALL SELECT 'category_rental_count', count(*) FROM ({CATEGORY_COUNTS_SQL})
"""


# Tables that mutations change and the derived tables read; a refresh takes them from the
# store's targets when it has them, and everything else from the source.
CURRENT_TARGETS = {
    "film": "film", "inventory": "inventory", "rental": "rental",
    "patron": "customer", "address": "address", "city": "city", "country": "country",
}


class CurrentTables(KeyedTargets):
    """Migrated targets, with phones, which the address target drops, from the source."""

    def __getitem__(self, name: str) -> DataFrame:
        if name != "address" or name not in self.targets:
            return super().__getitem__(name)
        phones = keyed(tables(self.spark, self.source), "address", ["phone"])
        return super().__getitem__(name).drop("phone").join(phones, "address_id", "left")


def refresh_derived_tables(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Rebuild the derived tables from the current tables, replacing their old contents.

    With a ``store`` holding migrated targets (for instance after a purge or a store
    opening), those targets are the current tables; film categories and phones, which no
    target keeps, come from ``source``. Returns (table_name, row_count) per derived table after
    the rebuild. Rebuilding twice gives the same tables.
    """
    from reelshift.plans.migrate import row_counts

    store = store or TableStore.fresh(spark, "derived")
    current = CurrentTables(spark, source, store, CURRENT_TARGETS, strict=True)
    names = write_derived(spark, current, store, replace=True)
    return row_counts(store, names)
