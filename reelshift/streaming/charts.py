"""A daily chart of the titles most rented lately, kept up to date while rentals stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.operators.keyed import latest_by_aggregate
from reelshift.plans.common import LATEST, keyed
from reelshift.session import fresh_folder
from reelshift.sources.store import TableStore, write_scratch
from reelshift.sources.tables import Source, tables
from reelshift.streaming.ranges import RangedTable
from reelshift.streaming.rentals import RANGE, merge_versions, rental_stream, run_stream

DAYS = 7
CHART = "day date, rank int, title string, rental_count bigint"

RECENT_TOP_TITLES_SQL = f"""
WITH d AS (SELECT CAST(r.rental_date AS DATE) AS day, f.title FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id)
  JOIN {LATEST['film']} f USING (film_id)),
c AS (SELECT CAST(day + later AS DATE) AS day, title, count(*) AS rental_count
  FROM d, (SELECT unnest(range(7))::INT AS later) GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rental_count DESC, title) AS INT) AS rank, title, rental_count
FROM c QUALIFY rank <= 10
"""


def recent_top_titles_stream(
    spark: SparkSession,
    folder: str,
    source: Source | None = None,
    store: TableStore | None = None,
    k: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The ``k`` titles most rented in the seven days up to each day: (day, rank, title, rental_count).

    The store keeps each rental's newest version and the rentals of each title and UTC day. A
    batch takes the rentals it corrects from the days they were counted for, adds the new
    ones, and renews the charts of those days and the six after each. There is no watermark:
    a late rental corrects old charts, at the price of reading the days around it. Inventory
    and film are fixed tables from ``source`` (default: ``folder``).
    """
    store = store or TableStore.fresh(spark, "chart-stream")
    src = tables(spark, source if source is not None else folder, strict=True)
    titles = keyed(src, "inventory", ["film_id"]).join(keyed(src, "film", ["title"]), "film_id").select("inventory_id", "title")
    versions = RangedTable(store, "chart_rentals", "rental_id bigint, inventory_id bigint, day int, last_update timestamp", "rental_id", RANGE)
    daily = RangedTable(store, "chart_days", "day int, title string, rentals bigint", "day", 30)
    name, key = "recent_top_titles", ["rental_id"]
    store.create(name, CHART, ["day", "rank"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.stream_batch(name):
            return
        day = F.floor(F.unix_seconds("rental_date") / 86_400).cast("int").alias("day")
        incoming = latest_by_aggregate(batch.select("rental_id", "inventory_id", day, "last_update"), key, "last_update")
        incoming = write_scratch(spark, incoming, fresh_folder(spark, "chart-batch"))
        if incoming.isEmpty():
            return
        held = versions.read(versions.ranges_in(incoming)).join(incoming.select("rental_id", F.col("last_update").alias("newer")), "rental_id")
        old = held.filter("newer > last_update").select("inventory_id", "day", F.lit(-1).alias("by"))
        known = held.filter("newer <= last_update").select("rental_id")
        new = incoming.join(known, "rental_id", "left_anti").select("inventory_id", "day", F.lit(1).alias("by"))
        copies = old.union(new).groupBy("inventory_id", "day").agg(F.sum("by").alias("by"))
        change = copies.join(titles, "inventory_id").groupBy("day", "title").agg(F.sum("by").alias("rentals"))
        change = write_scratch(spark, change, fresh_folder(spark, "chart-change"))
        staged = versions.stage(incoming, lambda current: merge_versions(current, incoming, key, "last_update"))
        counted = daily.stage(change, lambda current: current.unionByName(change).groupBy("day", "title").agg(F.sum("rentals").alias("rentals")))

        affected = change.select(F.explode(F.sequence("day", F.col("day") + (DAYS - 1))).alias("day")).distinct()
        around = sorted({r + near for r in daily.ranges_in(change) for near in (-1, 0, 1)})
        rows = daily.read(around, counted).filter("rentals > 0")
        recent = rows.select(F.explode(F.sequence("day", F.col("day") + (DAYS - 1))).alias("day"), "title", "rentals")
        totals = recent.join(affected, "day", "left_semi").groupBy("day", "title").agg(F.sum("rentals").alias("rental_count"))
        rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rental_count"), "title"))
        charts = totals.withColumn("rank", rank).filter(F.col("rank") <= k)
        charts = charts.select(F.date_from_unix_date("day").alias("day"), "rank", "title", "rental_count")
        kept = store.read(name).join(affected.select(F.date_from_unix_date("day").alias("day")), "day", "left_anti")
        store.publish({**staged, **counted, name: store.stage(name, kept.unionByName(charts), ["day", "rank"])}, stream=(name, batch_id))

    run_stream(rental_stream(spark, folder, max_files_per_trigger), apply, f"{store.root}/_streams/{name}")
    return store.read(name)
