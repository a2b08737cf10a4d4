"""What customers rented and paid: a table keyed by customer, titles rented together, customers by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.functions.columns import to_millis
from reelshift.plans.common import LATEST, keyed, latest_rentals, payment_totals
from reelshift.session import fresh_folder
from reelshift.sources.store import TableStore, write_scratch
from reelshift.sources.tables import Source, Tables, tables

RENTALS_BY_CUSTOMER_SQL = f"""
SELECT r.customer_id, date_trunc('millisecond', r.rental_date) AS rental_date, r.rental_id,
  date_trunc('millisecond', r.return_date) AS return_date, i.store_id, f.title, coalesce(p.paid, 0) AS paid
FROM {LATEST['rental']} r LEFT JOIN {LATEST['inventory']} i USING (inventory_id) LEFT JOIN {LATEST['film']} f USING (film_id)
LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM {LATEST['payment']} GROUP BY rental_id) p ON p.rental_id = r.rental_id
WHERE r.customer_id IS NOT NULL
"""


def build_rentals_by_customer(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Write and return the table of what each customer rented and paid, keyed by customer, time and rental.

    One row per rental with a customer, with the copy's store, the film's title and the sum of all
    payments that name the rental. Times are in whole milliseconds, as in the other targets.
    Copies meet their films before the rentals meet the copies.
    """
    store = store or TableStore.fresh(spark, "rentals-by-customer")
    src = tables(spark, source, strict=True)
    copies = keyed(src, "inventory", ["store_id", "film_id"]).join(keyed(src, "film", ["title"]), "film_id", "left")
    rentals = latest_rentals(src, ["customer_id", "inventory_id", "rental_date", "return_date"]).filter("customer_id IS NOT NULL")
    paid = F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("paid")
    rows = rentals.join(copies, "inventory_id", "left").join(payment_totals(src, "rental_id"), "rental_id", "left")
    times = [to_millis(c).alias(c) for c in ("rental_date", "return_date")]
    table = rows.select("customer_id", times[0], "rental_id", times[1], "store_id", "title", paid)
    return store.write("rentals_by_customer", table, ["customer_id", "rental_date", "rental_id"])


FILMS_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT r.customer_id, f.title FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id)
  JOIN {LATEST['film']} f USING (film_id) WHERE r.customer_id IS NOT NULL)
SELECT a.title, CAST(row_number() OVER (PARTITION BY a.title ORDER BY count(*) DESC, b.title) AS INT) AS rank,
  b.title AS other_title, count(*) AS customers
FROM b a JOIN b ON a.customer_id = b.customer_id AND a.title <> b.title
GROUP BY a.title, b.title HAVING count(*) >= 2 QUALIFY rank <= 10
"""


def rented_titles(src: Tables) -> DataFrame:
    """The different (customer_id, title) of all rentals whose customer and film are known."""
    copies = keyed(src, "inventory", ["film_id"]).join(keyed(src, "film", ["title"]), "film_id").select("inventory_id", "title")
    rentals = latest_rentals(src, ["customer_id", "inventory_id"]).filter("customer_id IS NOT NULL")
    return rentals.select("customer_id", "inventory_id").distinct().join(copies, "inventory_id").select("customer_id", "title").distinct()


def films_rented_together(spark: SparkSession, source: Source, k: int = 10, at_least: int = 2) -> DataFrame:
    """The ``k`` titles that most customers of a title rented as well: (title, rank, other_title, customers).

    Only pairs with ``at_least`` two customers count, so a pair that a single customer made needs
    no row. The customer with the most titles, a house account that rents nearly everything, is
    therefore never spread into pairs: the others' pairs are counted first, and each pair that
    this customer shares gets one more. Pairs are counted once, the smaller title first, and
    partly summed before they are shuffled.
    """
    if at_least < 2:
        raise ValueError("at_least must be 2 or more")
    baskets = write_scratch(spark, rented_titles(tables(spark, source)), fresh_folder(spark, "baskets"))
    largest = baskets.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").select("customer_id").first()
    house = F.lit(largest[0] if largest else None).cast("bigint")
    others = baskets.filter(F.col("customer_id") != house)
    pairs = (
        others.withColumnRenamed("title", "a")
        .join(others.withColumnRenamed("title", "b"), "customer_id")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"))
    )
    shared = baskets.filter(F.col("customer_id") == house)
    for side in ("a", "b"):
        pairs = pairs.join(shared.select(F.col("title").alias(side), F.lit(1).alias(f"house_{side}")), side, "left")
    together = F.coalesce(F.col("house_a") * F.col("house_b"), F.lit(0))
    counted = pairs.select("a", "b", (F.col("n") + together).alias("customers")).filter(F.col("customers") >= at_least)
    way = lambda x, y: F.struct(F.col(x).alias("title"), F.col(y).alias("other_title"))
    both = counted.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair"), "customers").select("pair.*", "customers")
    rank = F.row_number().over(Window.partitionBy("title").orderBy(F.desc("customers"), "other_title"))
    return both.withColumn("rank", rank).filter(F.col("rank") <= k).select("title", "rank", "other_title", "customers")


CUSTOMERS_BY_PERIOD_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, customer_id FROM {LATEST['rental']}),
m AS (SELECT DISTINCT month FROM r)
SELECT a.month AS first_month, b.month AS last_month, (SELECT count(DISTINCT customer_id) FROM r WHERE month BETWEEN a.month AND b.month) AS customers
FROM m a JOIN m b ON a.month <= b.month
"""

#: Sketches of 2^15 registers are off by 0.6 % on average.
REGISTERS = 15


def write_monthly_customers(spark: SparkSession, source: Source, store: TableStore) -> DataFrame:
    """Write one summary of the customers of every month (UTC) with rentals: (month, customers, as a sketch)."""
    rentals = latest_rentals(tables(spark, source), ["customer_id", "rental_date"])
    day = F.floor(F.unix_seconds("rental_date") / 86_400).cast("int")
    month = F.trunc(F.date_from_unix_date(day), "month").alias("month")
    sketches = rentals.groupBy(month).agg(F.hll_sketch_agg("customer_id", REGISTERS).alias("customers"))
    return store.write("monthly_customers", sketches, ["month"])


def customers_in_any_period(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """About how many customers rented in every span of months: (first_month, last_month, customers_estimate).

    The monthly summaries are stored, and every span is answered from them alone: merging them
    counts a customer of several months once. Later runs can read the stored table instead.
    """
    store = store or TableStore.fresh(spark, "monthly-customers")
    months = write_monthly_customers(spark, source, store)
    return customers_by_period(months)


def customers_by_period(months: DataFrame) -> DataFrame:
    """Every span of the months in a table of monthly summaries, with its estimated customers."""
    known = months.select(F.col("month").alias("first_month"))
    spans = known.join(months.select(F.col("month").alias("last_month")), F.col("first_month") <= F.col("last_month"))
    parts = spans.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return parts.groupBy("first_month", "last_month").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("customers_estimate"))
