"""Relational building blocks of the jobs, each runnable on its own.

These are the projections, filters, joins, aggregates, top-k and column conversions the
migrations and reports are made of, applied to one concrete question each. Filters on
raw source columns sit directly above the Parquet scan, so Spark pushes them into it
(row-group skipping by min/max statistics); joins on keys aggregate or collapse first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.columns import (
    full_name,
    money,
    notes_label,
    status_label,
    strict_full_name,
    to_float32,
    to_millis,
    uuid_from_id,
)
from reelshift.operators.delete import matches
from reelshift.operators.keyed import keyed_load
from reelshift.operators.topk import in_report_order, ranked_top_k, top_k
from reelshift.plans.common import LATEST, key_count, keyed, latest_rentals, payment_totals
from reelshift.plans.reports import customer_revenue
from reelshift.schema import SOURCES
from reelshift.sources.store import TableStore
from reelshift.sources.tables import Source, extract, tables

# -- projections and filters --------------------------------------------------------------

PROJECT_RENAME_SQL = "SELECT customer_id AS id, store_id AS sid, first_name, last_name FROM patron"


def project_rename(spark: SparkSession, source: Source) -> DataFrame:
    """Patron rows renamed as the customer list names them: id, sid, first and last name."""
    p = tables(spark, source)["patron"]
    return p.select(F.col("customer_id").alias("id"), F.col("store_id").alias("sid"), "first_name", "last_name")


LOOKUP_BY_KEY_SQL = "SELECT actor_id, first_name, last_name, last_update FROM actor WHERE actor_id = 1"


def lookup_by_key(spark: SparkSession, source: Source, actor_id: int = 1) -> DataFrame:
    """The actor row with this primary key (no row if absent); the filter reaches the scan."""
    return tables(spark, source)["actor"].filter(F.col("actor_id") == F.lit(actor_id).cast("bigint"))


def filter_equals(spark: SparkSession, source: Source, city: str, country_id: int) -> DataFrame:
    """Cities whose name equals ``city`` exactly within ``country_id``; first hit = smallest city_id."""
    c = tables(spark, source)["city"]
    hit = (F.col("city") == F.lit(city)) & (F.col("country_id") == F.lit(country_id).cast("bigint"))
    return c.filter(hit).select("city_id", "city", "country_id")


def filter_range(spark: SparkSession, source: Source, bound: int = 60) -> DataFrame:
    """Films strictly shorter than ``bound``; NULL length never matches."""
    f = tables(spark, source)["film"]
    return f.filter(F.col("length") < F.lit(bound)).select("film_id", "title", "length")


FILTER_RANGE_SQL = "SELECT film_id, title, length FROM film WHERE length < 60"

FILTER_NOT_NULL_SQL = (
    "SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment WHERE staff_id IS NOT NULL"
)


def filter_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Payments that name a staff member, repeated rows kept as often as they occur."""
    return tables(spark, source)["payment"].filter(F.col("staff_id").isNotNull())


# -- joins ------------------------------------------------------------------------------

JOIN_INNER_SQL = f"""
SELECT r.rental_id, r.inventory_id, i.film_id, f.title
FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id) JOIN {LATEST['film']} f USING (film_id)
"""


def join_inner(spark: SparkSession, source: Source) -> DataFrame:
    """Rentals whose copy and film both exist, with the film's title."""
    src = tables(spark, source)
    rentals = latest_rentals(src, ["inventory_id"])
    copies = keyed(src, "inventory", ["film_id"])
    films = keyed(src, "film", ["title"])
    # Copies meet films first, so a popular film gathers its copies in one task, not all its rentals.
    titled = copies.join(films, "film_id")
    return rentals.join(titled, "inventory_id").select("rental_id", "inventory_id", "film_id", "title")


JOIN_LEFT_SQL = f"""
SELECT a.actor_id, a.first_name, a.last_name, fa.film_id
FROM {LATEST['actor']} a LEFT JOIN {LATEST['film_actor']} fa USING (actor_id)
"""


def join_left(spark: SparkSession, source: Source) -> DataFrame:
    """Every actor with each linked film; an actor without films gives one row with NULL film."""
    src = tables(spark, source)
    actors = keyed(src, "actor", ["first_name", "last_name"])
    links = keyed(src, "film_actor", [])
    return actors.join(links, "actor_id", "left").select("actor_id", "first_name", "last_name", "film_id")


JOIN_LEFT_DEFAULT_SQL = f"""
WITH t AS (SELECT customer_id, sum(amount) AS total FROM {LATEST['payment']}
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, CAST(coalesce(t.total, 0) AS DOUBLE) AS revenue
FROM {LATEST['patron']} p LEFT JOIN t USING (customer_id)
"""


def join_left_default(spark: SparkSession, source: Source) -> DataFrame:
    """Every patron with its payment total, 0 where there is none."""
    return customer_revenue(tables(spark, source)).select("customer_id", money("total").alias("revenue"))


JOIN_LOOKUP_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS rental_count FROM {LATEST['rental']}
           WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY rental_count DESC, customer_id LIMIT 10)
SELECT c.customer_id, c.rental_count, p.first_name, p.last_name
FROM c LEFT JOIN {LATEST['patron']} p USING (customer_id)
"""


def join_lookup(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """The k heaviest renters, names fetched for those k rows only.

    The top rows are at most k, so they are broadcast to filter the patron table down
    to k rows before the final join; no other patron row moves.
    """
    src = tables(spark, source)
    counts = (
        latest_rentals(src, ["customer_id"])
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )
    order = [F.desc("rental_count"), F.asc("customer_id")]
    top = top_k(counts, order, k)
    names = keyed(src, "patron", ["first_name", "last_name"]).join(
        F.broadcast(top.select("customer_id")), "customer_id", "left_semi"
    )
    out = top.join(names, "customer_id", "left")
    return in_report_order(out, *order).select("customer_id", "rental_count", "first_name", "last_name")


def _short_film_keys(src, bound: int = 60) -> DataFrame:
    return keyed(src, "film", ["length"]).filter(matches(F.col("length") < bound)).select("film_id")


JOIN_SEMI_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id FROM {LATEST['inventory']} i
WHERE i.film_id IN (SELECT film_id FROM {LATEST['film']} WHERE length < 60)
"""

JOIN_ANTI_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id FROM {LATEST['inventory']} i
WHERE NOT EXISTS (SELECT 1 FROM {LATEST['film']} f WHERE f.length < 60 AND f.film_id = i.film_id)
"""


def join_semi(spark: SparkSession, source: Source, bound: int = 60) -> DataFrame:
    """Copies of films shorter than ``bound`` (a left-semi join on the film keys)."""
    src = tables(spark, source)
    copies = keyed(src, "inventory", ["film_id", "store_id"])
    return copies.join(_short_film_keys(src, bound), "film_id", "left_semi").select("inventory_id", "film_id", "store_id")


def join_anti(spark: SparkSession, source: Source, bound: int = 60) -> DataFrame:
    """Copies left after removing those of films shorter than ``bound`` (a left-anti join)."""
    src = tables(spark, source)
    copies = keyed(src, "inventory", ["film_id", "store_id"])
    return copies.join(_short_film_keys(src, bound), "film_id", "left_anti").select("inventory_id", "film_id", "store_id")


# -- aggregates -------------------------------------------------------------------------

AGG_COUNT_SQL = f"""
SELECT staff_id, count(*) AS rentals, count(customer_id) AS rentals_with_customer
FROM {LATEST['rental']} GROUP BY staff_id
"""


def agg_count(spark: SparkSession, source: Source) -> DataFrame:
    """Rentals per staff member (NULL staff one group) and how many of them name a customer."""
    rentals = latest_rentals(tables(spark, source), ["staff_id", "customer_id"])
    return rentals.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count("customer_id").alias("rentals_with_customer")
    )


AGG_COUNT_DISTINCT_SQL = "SELECT actor_id, count(DISTINCT film_id) AS film_count FROM film_actor GROUP BY actor_id"


def agg_count_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Exact number of distinct films linked to each actor id, whatever repeats the links hold.

    Spark plans it as two aggregations: (actor, film) pairs collapse map-side and are
    shuffled by the pair, then counted per actor.
    """
    links = tables(spark, source)["film_actor"]
    return links.groupBy("actor_id").agg(F.count_distinct("film_id").alias("film_count"))


AGG_SUM_SQL = f"""
SELECT staff_id, CAST(sum(amount) AS DOUBLE) AS revenue FROM {LATEST['payment']}
WHERE staff_id IS NOT NULL GROUP BY staff_id
"""


def agg_sum(spark: SparkSession, source: Source) -> DataFrame:
    """Payment amounts summed per non-NULL staff id, each payment once."""
    return payment_totals(tables(spark, source), "staff_id").select("staff_id", money("total").alias("revenue"))


DISTINCT_VALUES_SQL = "SELECT DISTINCT store_id FROM inventory"


def distinct_values(spark: SparkSession, source: Source) -> DataFrame:
    """The distinct store ids present in inventory."""
    return tables(spark, source)["inventory"].select("store_id").distinct()


# -- top-k and ranking --------------------------------------------------------------------

TOP_K_SQL = """
SELECT film_id, count(DISTINCT inventory_id) AS copies FROM inventory WHERE film_id IS NOT NULL
GROUP BY film_id ORDER BY copies DESC, film_id LIMIT 10
"""


def top_k_films_by_copies(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """The k films with the most copies, ties to the smaller film id."""
    src = tables(spark, source)
    inv = src["inventory"].filter(F.col("film_id").isNotNull())
    counts = inv.groupBy("film_id").agg(key_count(src, "inventory", "inventory_id").alias("copies"))
    order = [F.desc("copies"), F.asc("film_id")]
    return in_report_order(top_k(counts, order, k), *order)


RANK_ROWS_SQL = """
WITH c AS (SELECT store_id, count(DISTINCT inventory_id) AS copies FROM inventory GROUP BY store_id)
SELECT CAST(row_number() OVER (ORDER BY copies DESC, store_id) AS INTEGER) AS rank, store_id, copies
FROM c ORDER BY copies DESC, store_id LIMIT 5
"""


def rank_stores_by_copies(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """The k stores holding the most copies, numbered 1..k; tied stores get different ranks."""
    src = tables(spark, source)
    counts = src["inventory"].groupBy("store_id").agg(key_count(src, "inventory", "inventory_id").alias("copies"))
    return ranked_top_k(counts, [F.desc("copies"), F.asc("store_id")], k)


# -- column conversions -------------------------------------------------------------------

REKEY_UUID_SQL = """
WITH h AS (SELECT DISTINCT actor_id, lpad(lower(hex(actor_id)), 32, '0') AS h FROM actor)
SELECT actor_id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
       || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS actor_uuid FROM h
"""


def rekey_uuid(spark: SparkSession, source: Source) -> DataFrame:
    """Each actor id with the UUID of the same numeric value (fails on a negative id)."""
    ids = tables(spark, source)["actor"].select("actor_id").distinct()
    return ids.select("actor_id", uuid_from_id("actor_id").alias("actor_uuid"))


CONVERT_TYPES_SQL = f"""
SELECT film_id, CAST(rental_rate AS FLOAT) AS rental_rate, CAST(replacement_cost AS FLOAT) AS replacement_cost,
       date_trunc('millisecond', last_update) AS last_update, special_features
FROM {LATEST['film']}
"""


def convert_types(spark: SparkSession, source: Source) -> DataFrame:
    """Film prices as 32-bit floats and timestamps cut to milliseconds; lists pass through."""
    films = keyed(tables(spark, source), "film", ["rental_rate", "replacement_cost", "last_update", "special_features"])
    return films.select(
        "film_id",
        to_float32("rental_rate").alias("rental_rate"),
        to_float32("replacement_cost").alias("replacement_cost"),
        to_millis("last_update").alias("last_update"),
        "special_features",
    )


FULL_NAME_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS strict_name,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name
FROM {LATEST['patron']}
"""


def full_names(spark: SparkSession, source: Source) -> DataFrame:
    """Each patron's full name both ways: strict (NULL if a part is NULL) and lenient."""
    p = keyed(tables(spark, source), "patron", ["first_name", "last_name"])
    return p.select(
        "customer_id",
        strict_full_name("first_name", "last_name").alias("strict_name"),
        full_name("first_name", "last_name").alias("name"),
    )


STATUS_LABEL_SQL = f"""
SELECT customer_id, CASE WHEN activebool THEN 'active' ELSE '' END AS notes,
       CASE WHEN active = 1 THEN 'active' WHEN active = 0 THEN 'inactive' END AS status
FROM {LATEST['patron']}
"""


def status_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Each patron's two-way label (boolean flag) and three-way status (integer flag)."""
    p = keyed(tables(spark, source), "patron", ["activebool", "active"])
    return p.select("customer_id", notes_label("activebool").alias("notes"), status_label("active").alias("status"))


# -- reading and loading ------------------------------------------------------------------

RENTAL_COLUMNS = SOURCES["rental"].ddl

SOURCE_EXTRACT_SQL = (
    "SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM rental"
)


def source_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Every rental row as stored, repeats included, with the declared seven columns."""
    return extract(spark, RENTAL_COLUMNS, table="rental", source=source)


KEYED_LOAD_SQL = f"SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM {LATEST['rental']}"


def keyed_load_rentals(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Load rental into an empty keyed table on rental_id, newest last_update winning."""
    store = store or TableStore.fresh(spark, "keyed-load")
    incoming = extract(spark, RENTAL_COLUMNS, table="rental", source=source)
    rows = keyed_load(None, incoming, ["rental_id"], "last_update", SOURCES["rental"].identical_ties)
    return store.write("rental_load", rows, ["rental_id"])


TABLE_SCAN_SQL = f"SELECT inventory_id, store_id FROM {LATEST['inventory']}"


def table_scan(store: TableStore, name: str, columns: Sequence[str]) -> DataFrame:
    """Every row of a stored table with the chosen columns (only those are read)."""
    return store.read(name).select(*columns)


def scan_migrated_inventory(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Migrate inventory, then scan the stored target for inventory_id and store_id."""
    from reelshift.plans.migrate import migrate_table

    store = store or TableStore.fresh(spark, "scan")
    migrate_table(spark, source, "inventory", store)
    return table_scan(store, "inventory", ["inventory_id", "store_id"])
