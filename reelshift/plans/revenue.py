"""Money by place, and payments posted from the tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.functions.columns import to_float32
from reelshift.operators.keyed import overwrite_keys
from reelshift.plans.common import LATEST, keyed, payments_once
from reelshift.plans.mutations import migrated
from reelshift.session import fresh_folder
from reelshift.sources.store import TableStore, write_scratch
from reelshift.sources.tables import Source, tables

MONEY = "decimal(18,2)"

REVENUE_BY_REGION_SQL = f"""
WITH p AS (SELECT y.country_id, c.city_id, t.store_id, p.amount FROM {LATEST['payment']} p
  LEFT JOIN {LATEST['patron']} t USING (customer_id) LEFT JOIN {LATEST['address']} a ON a.address_id = t.address_id
  LEFT JOIN {LATEST['city']} c ON c.city_id = a.city_id LEFT JOIN {LATEST['country']} y ON y.country_id = c.country_id),
g AS (SELECT 'total' AS level, NULL::BIGINT AS country_id, NULL::BIGINT AS city_id, NULL::BIGINT AS store_id, count(*) AS payments, sum(amount) AS revenue FROM p
  UNION ALL SELECT 'country', country_id, NULL, NULL, count(*), sum(amount) FROM p GROUP BY country_id
  UNION ALL SELECT 'city', country_id, city_id, NULL, count(*), sum(amount) FROM p GROUP BY country_id, city_id
  UNION ALL SELECT 'store', country_id, city_id, store_id, count(*), sum(amount) FROM p GROUP BY country_id, city_id, store_id)
SELECT level, g.country_id, y.country, g.city_id, c.city, g.store_id, payments, coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN {LATEST['country']} y ON y.country_id = g.country_id LEFT JOIN {LATEST['city']} c ON c.city_id = g.city_id
"""


def revenue_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Payments and revenue in total and by the paying patrons' country, city and home store.

    ``level`` is total, country, city or store. An id that the links from payment to country don't
    reach is NULL and has rows of its own at each level, so every level adds up to the total.
    Payments are summed per customer before they meet any other table, and one pass over these
    sums gives all levels.
    """
    src = tables(spark, source)
    paid = payments_once(src, ["customer_id", "amount"]).groupBy("customer_id").agg(F.count("*").alias("n"), F.sum("amount").alias("sum"))
    countries, cities = keyed(src, "country", ["country"]), keyed(src, "city", ["city", "country_id"])
    known = countries.select(F.col("country_id").alias("known_country"))
    places = cities.join(known, F.col("country_id") == F.col("known_country"), "left").select("city_id", F.col("known_country").alias("country_id"))
    homes = keyed(src, "address", ["city_id"]).join(places, "city_id")
    patrons = keyed(src, "patron", ["store_id", "address_id"]).join(homes, "address_id", "left")
    rows = paid.join(patrons, "customer_id", "left").select("country_id", "city_id", "store_id", "n", "sum")
    nothing = spark.range(1).select(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast(MONEY).alias("sum"))  # keeps the total where nothing was paid
    levels = rows.unionByName(nothing, allowMissingColumns=True).rollup("country_id", "city_id", "store_id").agg(
        F.grouping_id().alias("coarse"), F.sum("n").alias("payments"), F.sum("sum").cast(MONEY).alias("revenue")
    )
    level = F.element_at(F.create_map(*[F.lit(v) for v in (7, "total", 3, "country", 1, "city", 0, "store")]), F.col("coarse").cast("int"))
    named = levels.withColumn("level", level).filter("level = 'total' OR payments > 0")
    return named.join(countries, "country_id", "left").join(cities.select("city_id", "city"), "city_id", "left").select(
        "level", "country_id", "country", "city_id", "city", "store_id", "payments", "revenue"
    )


POST_TILL_PAYMENTS_SQL = """
WITH l AS (SELECT *, count(*) AS n FROM till_payment GROUP BY ALL),
j AS (SELECT *, payment_id IS NULL OR count(*) OVER (PARTITION BY payment_id) > 1 AS rejected FROM l)
SELECT store_id, CAST(sum(n) AS BIGINT) AS received_rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows, count(*) FILTER (rejected) AS rejected_lines,
  count(*) FILTER (NOT rejected) AS posted_lines, coalesce(sum(amount) FILTER (NOT rejected), 0) AS posted_amount
FROM j GROUP BY store_id
"""


def post_till_payments(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Post the tills' payment lines to the payment target, set unsound ones aside, and report per store.

    Identical rows are one line. Lines without a payment_id, and all lines of a payment_id that
    has several different ones, go to the table ``rejected_till_payment``; the others take their
    keys in the payment target. Both tables are written as one unit, and posting the same lines
    again changes nothing. Returns (store_id, received_rows, repeated_rows, rejected_lines,
    posted_lines, posted_amount).
    """
    store = store or TableStore.fresh(spark, "till-payments")
    lines = tables(spark, source)["till_payment"]
    columns = lines.columns
    lines = lines.groupBy(*columns).agg(F.count("*").alias("rows"))
    # Lines without a key are split off first: they need no comparing, however many there are.
    different = F.count("*").over(Window.partitionBy("payment_id"))
    judged = lines.filter("payment_id IS NOT NULL").withColumn("rejected", different > 1)
    judged = judged.unionByName(lines.filter("payment_id IS NULL").withColumn("rejected", F.lit(True)))
    judged = write_scratch(spark, judged, fresh_folder(spark, "till-lines"))
    target = migrated(spark, source, store, "payment")
    posted = judged.filter("NOT rejected").withColumn("amount", to_float32("amount"))
    frames = {
        "payment": (overwrite_keys(target, posted, ["payment_id"]), ["payment_id"]),
        "rejected_till_payment": (judged.filter("rejected").select(*columns), []),
    }
    store.write_together(frames)
    count = lambda condition: F.count(F.when(condition, True))
    rejected = F.col("rejected")
    return judged.groupBy("store_id").agg(
        F.sum("rows").alias("received_rows"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        count(rejected).alias("rejected_lines"),
        count(~rejected).alias("posted_lines"),
        F.coalesce(F.sum(F.when(~rejected, F.col("amount"))), F.lit(0)).cast(MONEY).alias("posted_amount"),
    )
