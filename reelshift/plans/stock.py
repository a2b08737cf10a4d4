"""How much stock each store needs: copies out by the hour, and moving copies to where they are rented."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.operators.running import running_sum
from reelshift.plans.common import LATEST, keyed, latest_rentals
from reelshift.plans.mutations import migrated
from reelshift.sources.store import TableStore
from reelshift.sources.tables import Source, tables

HOUR = 3600

COPIES_OUT_SQL = f"""
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour),
out AS (SELECT i.store_id, r.inventory_id, r.rental_date, r.return_date
  FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id)),
n AS (SELECT o.store_id, h.hour, count(DISTINCT o.inventory_id) AS copies_out
  FROM hours h JOIN out o ON o.rental_date <= h.hour AND (o.return_date IS NULL OR o.return_date > h.hour) GROUP BY ALL)
SELECT s.store_id, CAST(h.hour AS TIMESTAMP) AS hour, coalesce(n.copies_out, 0) AS copies_out
FROM (SELECT DISTINCT store_id FROM {LATEST['inventory']}) s CROSS JOIN hours h
LEFT JOIN n ON n.store_id IS NOT DISTINCT FROM s.store_id AND n.hour = h.hour
"""


def copies_out_over_time(
    spark: SparkSession, source: Source, start: str = "2024-01-01 00:00:00", end: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """How many of its copies each store had out at every full hour from ``start`` up to ``end`` (UTC).

    A copy is out from its rental to its return. Overlapping rentals of a copy are merged first,
    so it counts once; what remains is one copy more at the first full hour of each absence and
    one less at the first hour after it. These changes are summed per store and hour, which
    leaves at most a row for each, and then added up over the hours, day by day. Rentals of
    absent copies count nowhere.
    """
    src = tables(spark, source)
    first, last = (F.unix_timestamp(F.lit(f"{t}Z").cast("timestamp")) / HOUR for t in (start, end))
    full_hour = lambda column: F.ceil(F.unix_micros(column) / (HOUR * 1_000_000))
    rentals = latest_rentals(src, ["inventory_id", "rental_date", "return_date"]).select(
        "inventory_id",
        F.greatest(full_hour("rental_date"), F.ceil(first)).alias("gone"),
        F.least(F.coalesce(full_hour("return_date"), F.ceil(last)), F.ceil(last)).alias("back"),
    )
    earlier = Window.partitionBy("inventory_id").orderBy("gone", "back").rowsBetween(Window.unboundedPreceding, -1)
    new = rentals.filter("gone < back").withColumn("gone", F.greatest("gone", F.max("back").over(earlier))).filter("gone < back")
    copies = keyed(src, "inventory", ["store_id"])
    change = F.explode(F.array(F.struct(F.col("gone").alias("at"), F.lit(1).alias("by")), F.struct(F.col("back").alias("at"), F.lit(-1).alias("by"))))
    changes = (
        new.join(copies, "inventory_id")
        .select("store_id", change.alias("change"))
        .groupBy("store_id", F.col("change.at").alias("at"))
        .agg(F.sum("change.by").alias("by"))
    )
    hours = copies.select("store_id").distinct().select("store_id", F.explode(F.sequence(F.ceil(first), F.ceil(last) - 1)).alias("at"))
    rows = hours.join(changes, ["store_id", "at"], "left").fillna(0, ["by"]).withColumn("day", F.floor(F.col("at") / 24))
    out = running_sum(rows, "store_id", "day", ["at"], "by", "copies_out")
    return out.select("store_id", F.timestamp_seconds(F.col("at") * HOUR).alias("hour"), "copies_out")


RELOCATE_BY_DEMAND_SQL = f"""
WITH i AS (SELECT inventory_id, film_id, store_id FROM {LATEST['inventory']}),
d AS (SELECT i.film_id, p.store_id, count(*) AS d FROM {LATEST['rental']} r JOIN i USING (inventory_id)
  JOIN {LATEST['patron']} p ON p.customer_id = r.customer_id WHERE i.film_id IS NOT NULL AND p.store_id IS NOT NULL GROUP BY ALL),
q AS (SELECT film_id, store_id, n * d // t AS whole, (n * d) % t AS part, n,
    n - sum(n * d // t) OVER (PARTITION BY film_id) AS left_over
  FROM (SELECT d.*, sum(d) OVER (PARTITION BY film_id) AS t, (SELECT count(*) FROM i WHERE i.film_id = d.film_id) AS n FROM d)),
quota AS (SELECT film_id, store_id,
    whole + (row_number() OVER (PARTITION BY film_id ORDER BY part DESC, store_id) <= left_over)::INT AS quota FROM q),
c AS (SELECT i.*, coalesce(row_number() OVER (PARTITION BY i.film_id, i.store_id ORDER BY inventory_id) <= coalesce(quota, 0), false) AS stays
  FROM i LEFT JOIN quota USING (film_id, store_id)),
o AS (SELECT q.film_id, q.store_id, sum(quota - kept) OVER (PARTITION BY q.film_id ORDER BY q.store_id) AS upto, quota - kept AS open
  FROM quota q JOIN (SELECT q.film_id, q.store_id, count(c.inventory_id) AS kept FROM quota q LEFT JOIN c ON c.film_id = q.film_id
    AND c.store_id = q.store_id AND c.stays GROUP BY ALL) k USING (film_id, store_id)),
m AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY inventory_id) AS nth FROM c WHERE NOT stays)
SELECT i.inventory_id, i.film_id, i.store_id AS old_store_id, coalesce(o.store_id, i.store_id) AS store_id
FROM i LEFT JOIN m USING (inventory_id) LEFT JOIN o ON o.film_id = m.film_id AND m.nth > o.upto - o.open AND m.nth <= o.upto
"""


def store_quotas(demand: DataFrame, copies: DataFrame) -> DataFrame:
    """Each film's copies shared out by demand, by largest remainder: (film_id, store_id, quota).

    ``demand`` has (film_id, store_id, demand) and ``copies`` (film_id, copies). Every store gets
    the whole part of its share; the copies left over go to the largest fractions, which all have
    the same denominator and so compare exactly, ties to the smaller store_id.
    """
    film = Window.partitionBy("film_id")
    share = F.col("copies") * F.col("demand")
    shares = (
        demand.join(copies, "film_id")
        .withColumn("all", F.sum("demand").over(film))
        .withColumn("part", share % F.col("all"))
        .withColumn("whole", ((share - F.col("part")) / F.col("all")).cast("bigint"))
        .withColumn("left_over", F.col("copies") - F.sum("whole").over(film))
        .withColumn("place", F.row_number().over(film.orderBy(F.desc("part"), "store_id")))
    )
    return shares.select("film_id", "store_id", (F.col("whole") + (F.col("place") <= F.col("left_over")).cast("bigint")).alias("quota"))


def relocate_by_demand(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Move each film's copies to the home stores of the patrons who rent it, and write inventory.

    A store keeps its copies with the smallest ids, up to its quota (see ``store_quotas``); the
    film's others fill the open places, by rising id and store. Copies of films that no known
    patron rented, or without a film, stay. Returns (inventory_id, film_id, old_store_id, store_id).
    Rentals are counted per film and store before anything else meets them.
    """
    store = store or TableStore.fresh(spark, "relocate-by-demand")
    src = tables(spark, source)
    inventory = migrated(spark, source, store, "inventory")
    films = inventory.filter("film_id IS NOT NULL")
    homes = keyed(src, "patron", ["store_id"]).filter("store_id IS NOT NULL")
    rented = latest_rentals(src, ["inventory_id", "customer_id"]).groupBy("inventory_id", "customer_id").agg(F.count("*").alias("n"))
    demand = (
        rented.join(films.select("inventory_id", "film_id"), "inventory_id")
        .join(homes, "customer_id")
        .groupBy("film_id", "store_id")
        .agg(F.sum("n").alias("demand"))
    )
    quotas = store_quotas(demand, films.groupBy("film_id").agg(F.count("*").alias("copies")))
    here = Window.partitionBy("film_id", "store_id")
    placed = films.join(quotas, ["film_id", "store_id"], "left").withColumn(
        "stays", F.row_number().over(here.orderBy("inventory_id")) <= F.coalesce("quota", F.lit(0))
    )
    held = films.groupBy("film_id", "store_id").agg(F.count("*").alias("held"))
    free = F.greatest(F.col("quota") - F.coalesce("held", F.lit(0)), F.lit(0))
    upto = F.sum("free").over(Window.partitionBy("film_id").orderBy("store_id"))
    open_places = quotas.join(held, ["film_id", "store_id"], "left").withColumn("free", free).withColumn("upto", upto).filter("free > 0")
    moving = placed.filter("NOT stays").select(
        "inventory_id", "film_id", F.row_number().over(Window.partitionBy("film_id").orderBy("inventory_id")).alias("nth")
    )
    o = open_places.select(F.col("film_id").alias("film"), F.col("store_id").alias("new_store_id"), "upto", "free")
    moved = moving.join(o, (F.col("film_id") == F.col("film")) & (F.col("nth") <= F.col("upto")) & (F.col("nth") > F.col("upto") - F.col("free")))
    after = inventory.join(moved.select("inventory_id", "new_store_id"), "inventory_id", "left")
    columns = [F.coalesce("new_store_id", "store_id").alias("store_id") if c == "store_id" else F.col(c) for c in inventory.columns]
    written = store.write("inventory", after.select(*columns), ["inventory_id"])
    before = inventory.select("inventory_id", F.col("store_id").alias("old_store_id"))
    return written.join(before, "inventory_id").select("inventory_id", "film_id", "old_store_id", "store_id")
