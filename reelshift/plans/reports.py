"""The nine standing reports (4a-4i) and their source-side twins.

Two families answer the same questions with different meanings, and both are kept:

- the *migrated* reports count per id, give 0 to a customer or staff member without
  payments and treat a NULL customer as a group of its own;
- the *source twins* group by full name (namesakes merge), give NULL where nothing was
  paid and count only non-NULL customer ids.

Every report aggregates before it joins and limits before it looks up names, so joins
see one row per group, not one per rental or payment; each top-k is a
TakeOrderedAndProject (per-partition top rows, then a merge). Money is summed as exact
decimals and turned into double only for output.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the source tables; the
tests compare the Spark result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.columns import full_name, money, status_label, uuid_from_id
from reelshift.operators.topk import in_report_order, ranked_top_k, top_k
from reelshift.plans.common import LATEST, key_count, keyed, latest_rentals, payment_totals
from reelshift.plans.derived import (
    CATEGORY_COUNTS_SQL,
    CUSTOMER_LIST_SQL,
    TITLE_COUNTS_SQL,
    category_rental_counts_frame,
    customer_list_frame,
    title_rental_counts_frame,
)
from reelshift.schema import SOURCES
from reelshift.sources.store import TableStore
from reelshift.sources.tables import Source, Tables, tables

# -- 4a ---------------------------------------------------------------------------------

INVENTORY_COUNT_SQL = "SELECT count(DISTINCT inventory_id) AS copies FROM inventory"


def inventory_count(spark: SparkSession, source: Source) -> DataFrame:
    """4a: the number of physical copies (distinct inventory ids), films and rentals aside."""
    src = tables(spark, source)
    return src["inventory"].agg(key_count(src, "inventory", "inventory_id").alias("copies"))


INVENTORY_FILM_COUNT_SQL = f"SELECT count(film_id) AS copies FROM {LATEST['inventory']}"


def inventory_film_count(spark: SparkSession, source: Source) -> DataFrame:
    """4a, source twin: copies that name a film (film_id not NULL), each copy once."""
    inv = keyed(tables(spark, source), "inventory", ["film_id"])
    return inv.agg(F.count("film_id").alias("copies"))


# -- 4b ---------------------------------------------------------------------------------

DISTINCT_FILMS_PER_STORE_SQL = f"""
SELECT store_id, count(DISTINCT film_id) AS film_count
FROM {LATEST['inventory']} GROUP BY store_id
"""


def distinct_films_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """4b: per store with copies, the number of distinct non-NULL films it stocks."""
    inv = keyed(tables(spark, source), "inventory", ["store_id", "film_id"])
    return inv.groupBy("store_id").agg(F.count_distinct("film_id").alias("film_count"))


def approx_distinct_films_per_store(spark: SparkSession, source: Source, rsd: float = 0.01) -> DataFrame:
    """4b estimated with HyperLogLog++ sketches instead of exact distinct counting.

    Each store's sketch is built map-side and merged, so the shuffle carries one small
    sketch per store and task whatever the number of films. With ``rsd=0.01`` the
    estimate's standard error is 1 %, well inside a 5 % bound; small counts are exact.
    """
    inv = keyed(tables(spark, source), "inventory", ["store_id", "film_id"])
    est = F.approx_count_distinct("film_id", rsd).cast("double")
    return inv.groupBy("store_id").agg(est.alias("film_count_estimate"))


# -- 4c ---------------------------------------------------------------------------------


def actor_film_counts(src: Tables) -> DataFrame:
    """Distinct films per actor id present in film_actor.

    The link table holds each (actor, film) pair once, so where the extract promises it
    a plain count per actor is exact and needs no shuffle of the pairs.
    """
    links = src["film_actor"]
    if SOURCES["film_actor"].unique and not src.strict:
        films = F.count("film_id")
    else:
        films = F.count_distinct("film_id")
    return links.groupBy("actor_id").agg(films.alias("film_count"))


def top_actors(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4c: the k actor ids with the most films, names looked up for those k only."""
    src = tables(spark, source)
    order = [F.desc("film_count"), F.asc("actor_id")]
    top = top_k(actor_film_counts(src), order, k)
    names = keyed(src, "actor", ["first_name", "last_name"]).join(
        F.broadcast(top.select("actor_id")), "actor_id", "left_semi"
    )
    out = top.join(names, "actor_id", "left")
    return in_report_order(out, *order).select(
        uuid_from_id("actor_id").alias("actor_id"), "first_name", "last_name", "film_count"
    )


TOP_ACTORS_SQL = f"""
WITH c AS (SELECT actor_id, count(DISTINCT film_id) AS film_count FROM film_actor GROUP BY actor_id
           ORDER BY film_count DESC, actor_id LIMIT 10),
     h AS (SELECT lpad(lower(hex(c.actor_id)), 32, '0') AS h, a.first_name, a.last_name, c.film_count
           FROM c LEFT JOIN {LATEST['actor']} a USING (actor_id))
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
       || '-' || substr(h, 21, 12) AS actor_id, first_name, last_name, film_count
FROM h
"""

TOP_ACTOR_NAMES_SQL = f"""
SELECT coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS name,
       count(DISTINCT fa.film_id) AS film_count
FROM {LATEST['actor']} a LEFT JOIN film_actor fa USING (actor_id)
GROUP BY 1 ORDER BY film_count DESC, name LIMIT 10
"""


def top_actor_names(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4c, source twin: the k full names with most distinct films; namesakes merge, filmless count 0."""
    src = tables(spark, source)
    actors = keyed(src, "actor", ["first_name", "last_name"]).select(
        "actor_id", full_name("first_name", "last_name").alias("name")
    )
    links = src["film_actor"].select("actor_id", "film_id")
    counts = actors.join(links, "actor_id", "left").groupBy("name").agg(F.count_distinct("film_id").alias("film_count"))
    order = [F.desc("film_count"), F.asc("name")]
    return in_report_order(top_k(counts, order, k), *order)


# -- 4d ---------------------------------------------------------------------------------

REVENUE_PER_STAFF_SQL = f"""
WITH t AS (SELECT staff_id, sum(amount) AS total FROM {LATEST['payment']}
           WHERE staff_id IS NOT NULL GROUP BY staff_id)
SELECT s.staff_id, CAST(coalesce(t.total, 0) AS DOUBLE) AS revenue
FROM {LATEST['staff']} s LEFT JOIN t USING (staff_id)
"""


def revenue_per_staff(spark: SparkSession, source: Source) -> DataFrame:
    """4d: payments taken by every staff member, 0 for those who took none."""
    src = tables(spark, source)
    staff = keyed(src, "staff", [])
    totals = payment_totals(src, "staff_id")
    return staff.join(totals, "staff_id", "left").select(
        "staff_id", money(F.coalesce(F.col("total"), F.lit(0))).alias("revenue")
    )


STAFF_LIST_SQL = f"""
SELECT staff_id AS id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name
FROM {LATEST['staff']}
"""


def staff_list_frame(src: Tables) -> DataFrame:
    staff = keyed(src, "staff", ["first_name", "last_name"])
    return staff.select(F.col("staff_id").alias("id"), full_name("first_name", "last_name").alias("name"))


def staff_list(spark: SparkSession, source: Source) -> DataFrame:
    """The staff list view: each staff id with its full name (a NULL part read as empty)."""
    return staff_list_frame(tables(spark, source))


REVENUE_PER_STAFF_NAME_SQL = f"""
WITH t AS (SELECT staff_id, sum(amount) AS total FROM {LATEST['payment']}
           WHERE staff_id IS NOT NULL GROUP BY staff_id),
     sl AS ({STAFF_LIST_SQL})
SELECT sl.name, CAST(sum(t.total) AS DOUBLE) AS revenue
FROM sl LEFT JOIN t ON sl.id = t.staff_id GROUP BY sl.name
"""


def revenue_per_staff_name(spark: SparkSession, source: Source) -> DataFrame:
    """4d, source twin: payment totals per staff full name; namesakes merge, NULL if none."""
    src = tables(spark, source)
    totals = payment_totals(src, "staff_id").withColumnRenamed("staff_id", "id")
    joined = staff_list_frame(src).join(totals, "id", "left")
    return joined.groupBy("name").agg(money(F.sum("total")).alias("revenue"))


# -- 4e ---------------------------------------------------------------------------------

TOP_RENTERS_SQL = f"""
SELECT customer_id, count(*) AS rental_count FROM {LATEST['rental']}
GROUP BY customer_id ORDER BY rental_count DESC, customer_id NULLS LAST LIMIT 10
"""

TOP_RENTERS_SOURCE_SQL = f"""
SELECT customer_id, count(customer_id) AS rental_count FROM {LATEST['rental']}
GROUP BY customer_id ORDER BY rental_count DESC, customer_id NULLS LAST LIMIT 10
"""


def _renter_counts(src: Tables, count_nulls: bool) -> DataFrame:
    rentals = latest_rentals(src, ["customer_id"])
    measure = F.count(F.lit(1)) if count_nulls else F.count("customer_id")
    return rentals.groupBy("customer_id").agg(measure.alias("rental_count"))


def top_renters(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4e: the k customer ids with most rentals; NULL customers form one group, ranked after ids on ties."""
    order = [F.desc("rental_count"), F.asc_nulls_last("customer_id")]
    return in_report_order(top_k(_renter_counts(tables(spark, source), True), order, k), *order)


def top_renters_source(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4e, source twin: counts non-NULL customer ids, so the NULL group scores 0."""
    order = [F.desc("rental_count"), F.asc_nulls_last("customer_id")]
    return in_report_order(top_k(_renter_counts(tables(spark, source), False), order, k), *order)


# -- 4f ---------------------------------------------------------------------------------

TOP_SPENDERS_SQL = f"""
WITH t AS (SELECT customer_id, sum(amount) AS total FROM {LATEST['payment']}
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS name, p.store_id,
       CAST(coalesce(t.total, 0) AS DOUBLE) AS revenue
FROM {LATEST['patron']} p LEFT JOIN t USING (customer_id)
ORDER BY coalesce(t.total, 0) DESC, p.customer_id LIMIT 10
"""


def customer_revenue(src: Tables) -> DataFrame:
    """Every patron with full name, home store and exact payment total (0 if none)."""
    patrons = keyed(src, "patron", ["store_id", "first_name", "last_name"])
    totals = payment_totals(src, "customer_id")
    return patrons.join(totals, "customer_id", "left").select(
        "customer_id",
        full_name("first_name", "last_name").alias("name"),
        "store_id",
        F.coalesce(F.col("total"), F.lit(0)).alias("total"),
    )


def top_spenders(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4f: the k patrons who paid the most, with full name and home store."""
    order = [F.desc("total"), F.asc("customer_id")]
    top = top_k(customer_revenue(tables(spark, source)), order, k)
    return in_report_order(top, *order).select("customer_id", "name", "store_id", money("total").alias("revenue"))


TOP_SPENDER_NAMES_SQL = f"""
WITH t AS (SELECT customer_id, sum(amount) AS total FROM {LATEST['payment']}
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
     g AS (SELECT p.store_id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS name,
                  sum(t.total) AS total
           FROM {LATEST['patron']} p LEFT JOIN t USING (customer_id) GROUP BY 1, 2)
SELECT name, store_id, CAST(total AS DOUBLE) AS revenue FROM g
ORDER BY total DESC NULLS FIRST, store_id, name LIMIT 10
"""


def top_spender_names(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4f, source twin: totals per (store, full name); groups without payments come first."""
    src = tables(spark, source)
    patrons = keyed(src, "patron", ["store_id", "first_name", "last_name"]).select(
        "customer_id", "store_id", full_name("first_name", "last_name").alias("name")
    )
    totals = payment_totals(src, "customer_id")
    groups = patrons.join(totals, "customer_id", "left").groupBy("store_id", "name").agg(F.sum("total").alias("total"))
    order = [F.desc_nulls_first("total"), F.asc("store_id"), F.asc("name")]
    top = top_k(groups, order, k)
    return in_report_order(top, *order).select("name", "store_id", money("total").alias("revenue"))


# -- 4g / 4h ----------------------------------------------------------------------------



TOP_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rental_count DESC, title) AS INTEGER) AS rank, title, rental_count
FROM ({TITLE_COUNTS_SQL}) ORDER BY rental_count DESC, title LIMIT 10
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rental_count DESC, category_name) AS INTEGER) AS rank,
       category_name, rental_count
FROM ({CATEGORY_COUNTS_SQL}) ORDER BY rental_count DESC, category_name LIMIT 3
"""

TOP_TITLES_LIVE_SQL = f"SELECT title, rental_count FROM ({TITLE_COUNTS_SQL}) ORDER BY rental_count DESC, title LIMIT 10"

TOP_CATEGORIES_LIVE_SQL = f"""
SELECT category_name AS name, rental_count FROM ({CATEGORY_COUNTS_SQL})
ORDER BY rental_count DESC, category_name LIMIT 3
"""


def _stored_or_built(spark: SparkSession, source: Source, store: TableStore | None, name: str, build) -> DataFrame:
    return store.read(name) if store is not None else build(tables(spark, source))


def top_titles(spark: SparkSession, source: Source, k: int = 10, store: TableStore | None = None) -> DataFrame:
    """4g: the k most-rented titles from the stored title counts, ranked 1..k.

    With ``store`` the stored ``film_rental_count_by_title`` snapshot is read (stale after
    deletes until refreshed); without, the counts are built from ``source``.
    """
    counts = _stored_or_built(spark, source, store, "film_rental_count_by_title", title_rental_counts_frame)
    return ranked_top_k(counts, [F.desc("rental_count"), F.asc("title")], k)


def top_categories(spark: SparkSession, source: Source, k: int = 3, store: TableStore | None = None) -> DataFrame:
    """4h: the k most-rented categories from the stored category counts, ranked 1..k."""
    counts = _stored_or_built(spark, source, store, "category_rental_count", category_rental_counts_frame)
    return ranked_top_k(counts, [F.desc("rental_count"), F.asc("category_name")], k)


def top_titles_live(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """4g computed live from the current rental, inventory and film tables."""
    order = [F.desc("rental_count"), F.asc("title")]
    return in_report_order(top_k(title_rental_counts_frame(tables(spark, source)), order, k), *order)


def top_categories_live(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """4h computed live from the current rental, inventory and film_category tables."""
    counts = category_rental_counts_frame(tables(spark, source)).withColumnRenamed("category_name", "name")
    order = [F.desc("rental_count"), F.asc("name")]
    return in_report_order(top_k(counts, order, k), *order)


# -- 4i ---------------------------------------------------------------------------------


CUSTOMER_LIST_PREVIEW_SQL = f"SELECT * FROM ({CUSTOMER_LIST_SQL}) ORDER BY id LIMIT 10"

CUSTOMER_STATUS_VIEW_SQL = f"""
SELECT p.customer_id AS id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS name, a.address,
       a.postal_code AS zip_code, a.phone, c.city, k.country,
       CASE WHEN p.active = 1 THEN 'active' WHEN p.active = 0 THEN 'inactive' END AS notes, p.store_id AS sid
FROM {LATEST['patron']} p JOIN {LATEST['address']} a USING (address_id)
JOIN {LATEST['city']} c USING (city_id) JOIN {LATEST['country']} k USING (country_id)
"""


def customer_list_preview(
    spark: SparkSession, source: Source, n: int = 10, store: TableStore | None = None
) -> DataFrame:
    """4i: the first n rows of the customer list in id order."""
    rows = _stored_or_built(spark, source, store, "customer_list", customer_list_frame)
    return in_report_order(top_k(rows, [F.asc("id")], n), F.asc("id"))


def customer_status_view(spark: SparkSession, source: Source) -> DataFrame:
    """4i, source twin: every customer with a full address chain and a three-state status."""
    src = tables(spark, source)
    patron = keyed(src, "patron", ["store_id", "first_name", "last_name", "address_id", "active"])
    address = keyed(src, "address", ["address", "city_id", "postal_code", "phone"])
    city = keyed(src, "city", ["city", "country_id"])
    country = keyed(src, "country", ["country"])
    chain = patron.join(address, "address_id").join(city, "city_id").join(country, "country_id")
    return chain.select(
        F.col("customer_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        status_label("active").alias("notes"),
        F.col("store_id").alias("sid"),
    )


# -- further reports ----------------------------------------------------------------------

REVENUE_PER_STORE_SQL = f"""
WITH t AS (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM {LATEST['payment']} GROUP BY customer_id)
SELECT p.store_id, CAST(sum(t.n) AS BIGINT) AS payments, CAST(sum(t.total) AS DOUBLE) AS revenue
FROM t LEFT JOIN {LATEST['patron']} p USING (customer_id) GROUP BY p.store_id
"""


def revenue_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Payments and revenue per home store of the paying patron, each payment once.

    Payments without a customer, or from a customer missing from patron, are summed in
    a row of their own with a NULL store. Payments are summed per customer before the
    patron table is joined, so a house account is a single row in that join.
    """
    src = tables(spark, source)
    per_customer = (
        keyed(src, "payment", ["customer_id", "amount"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )
    homes = keyed(src, "patron", ["store_id"])
    joined = per_customer.join(homes, "customer_id", "left")
    return joined.groupBy("store_id").agg(
        F.sum("n").cast("bigint").alias("payments"), money(F.sum("total")).alias("revenue")
    )


OVERDUE_RENTALS_SQL = f"""
SELECT i.store_id, strftime(r.rental_date, '%Y-%m') AS month, count(*) AS rentals,
  count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) AS returned_late,
  count(*) FILTER (WHERE r.return_date IS NULL) AS still_out
FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id) LEFT JOIN {LATEST['film']} f USING (film_id)
GROUP BY 1, 2
"""


def overdue_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Per store and month of rental: rentals, those returned after their due date, those still out.

    A rental is due ``rental_duration`` days after ``rental_date`` (the film's loan
    period); each rental counts once, with its newest version, so a return filled in
    later is seen. Rentals of absent copies have no store and are left out; a copy
    without a known film still counts, but cannot be late. Months are those of the
    session time zone. Copies meet their films before the rentals meet the copies, so
    the rental-level join is on the copy key only.
    """
    src = tables(spark, source)
    rentals = latest_rentals(src, ["inventory_id", "rental_date", "return_date"])
    copies = keyed(src, "inventory", ["store_id", "film_id"]).join(
        keyed(src, "film", ["rental_duration"]), "film_id", "left"
    )
    rows = rentals.join(copies.select("inventory_id", "store_id", "rental_duration"), "inventory_id")
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration"))
    return rows.groupBy("store_id", F.date_format("rental_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when(F.col("return_date") > due, True)).alias("returned_late"),
        F.count(F.when(F.col("return_date").isNull(), True)).alias("still_out"),
    )


OVERDUE_AS_OF_SQL = f"""
SELECT i.store_id, r.rental_id, f.title, r.rental_date + f.rental_duration * INTERVAL 24 HOUR AS due_at,
  floor(epoch(TIMESTAMP '2025-07-01 00:00:00' - (r.rental_date + f.rental_duration * INTERVAL 24 HOUR)) / 86400)::BIGINT AS days_overdue,
  r.customer_id, CASE WHEN p.customer_id IS NOT NULL THEN coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') END AS name,
  p.email, a.phone
FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id) JOIN {LATEST['film']} f USING (film_id)
LEFT JOIN {LATEST['patron']} p ON p.customer_id = r.customer_id LEFT JOIN {LATEST['address']} a ON a.address_id = p.address_id
WHERE r.rental_date <= TIMESTAMP '2025-07-01 00:00:00'
  AND r.rental_date + f.rental_duration * INTERVAL 24 HOUR < TIMESTAMP '2025-07-01 00:00:00'
  AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2025-07-01 00:00:00')
"""


def overdue_rentals_as_of(spark: SparkSession, source: Source, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """The rentals out past their due time at ``as_of`` (UTC), each with its store and the patron to remind.

    A rental is due after its film's loan period in days of 24 hours. Rentals that were not
    out at that moment are dropped before any join, so only overdue candidates meet copies,
    films and patrons. Rentals without a known patron stay, with no one to remind.
    """
    src = tables(spark, source)
    moment = F.lit(f"{as_of}Z").cast("timestamp")
    rentals = latest_rentals(src, ["inventory_id", "customer_id", "rental_date", "return_date"])
    out = rentals.filter((F.col("rental_date") <= moment) & (F.col("return_date").isNull() | (F.col("return_date") > moment)))
    copies = keyed(src, "inventory", ["store_id", "film_id"]).join(keyed(src, "film", ["title", "rental_duration"]), "film_id")
    due = F.col("rental_date") + F.make_dt_interval(hours=F.col("rental_duration") * 24)
    late = out.join(copies, "inventory_id").withColumn("due_at", due).filter(F.col("due_at") < moment)
    phones = keyed(src, "address", ["phone"])
    patrons = keyed(src, "patron", ["first_name", "last_name", "email", "address_id"]).join(phones, "address_id", "left")
    name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    seconds = F.unix_micros(moment) - F.unix_micros("due_at")
    return late.join(patrons.select("customer_id", name.alias("name"), "email", "phone"), "customer_id", "left").select(
        "store_id", "rental_id", "title", "due_at", F.floor(seconds / 86_400_000_000).cast("bigint").alias("days_overdue"),
        "customer_id", "name", "email", "phone",
    )


UNDERPAID_RENTALS_SQL = f"""
SELECT r.rental_id, r.customer_id, i.store_id, f.rental_rate AS rate, coalesce(p.paid, 0) AS paid, f.rental_rate - coalesce(p.paid, 0) AS owed
FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id) JOIN {LATEST['film']} f USING (film_id)
LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM {LATEST['payment']} GROUP BY rental_id) p ON p.rental_id = r.rental_id
WHERE coalesce(p.paid, 0) < f.rental_rate
"""


def underpaid_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Rentals whose payments don't cover the film's rental rate, with the amount still owed.

    Each rental and payment counts once. Rentals without a known copy and film have no rate
    and are left out. Migrated payments no longer name their rental, so this reads the source.
    """
    src = tables(spark, source)
    money = "decimal(18,2)"
    rates = keyed(src, "inventory", ["store_id", "film_id"]).join(keyed(src, "film", ["rental_rate"]), "film_id")
    rates = rates.select("inventory_id", "store_id", F.col("rental_rate").cast(money).alias("rate"))
    paid = payment_totals(src, "rental_id").select("rental_id", F.col("total").cast(money).alias("total"))
    rentals = latest_rentals(src, ["inventory_id", "customer_id"]).join(rates, "inventory_id").join(paid, "rental_id", "left")
    rows = rentals.withColumn("paid", F.coalesce("total", F.lit(0).cast(money))).filter("paid < rate")
    return rows.select("rental_id", "customer_id", "store_id", "rate", "paid", (F.col("rate") - F.col("paid")).cast(money).alias("owed"))
