"""Structured Streaming over arriving rental rows.

Rental rows arrive in any order and batch sizes, with exact repeats and re-sent versions
(a return filled in later, with a newer ``last_update``). Both jobs read the rows with a
file stream source, apply each micro-batch with ``foreachBatch`` to keyed tables in a
``TableStore`` and stop when the available input is processed (``availableNow``).

Rentals are stored in ranges of their ids (see ``streaming.ranges``). A batch rewrites only the
ranges it names, and merges only the rows whose key it names.

Exactly-once: Spark's checkpoint records which input a batch covered, and the store's
manifest records the last batch id each job published, in the same atomic step as the
batch's tables. A batch replayed after a crash finds its id already recorded and is
skipped, so a restart from the saved progress neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.operators.keyed import latest_by_aggregate
from reelshift.plans.common import keyed
from reelshift.schema import SOURCES
from reelshift.sources.store import TableStore, is_dir
from reelshift.sources.tables import Source, tables
from reelshift.streaming.ranges import RangedTable

RENTAL = SOURCES["rental"]

#: How many rental ids a stored range covers.
RANGE = 1_000_000


def rental_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rental rows as a stream from ``<folder>/rental.parquet`` (a file or a folder of files)."""
    path = f"{folder.rstrip('/')}/rental.parquet"
    reader = spark.readStream.schema(RENTAL.ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "rental.parquet").parquet(folder)


def merge_versions(current: DataFrame, incoming: DataFrame, key: list[str], order: str) -> DataFrame:
    """The keyed table after a batch: per key the newer of the stored and the incoming version.

    Only the stored rows whose key the batch names take part in the merge (a left-semi
    join); all other rows pass through untouched (a left-anti join). Both joins build on
    the batch's key set, which AQE broadcasts when it is small, so the stored table is
    scanned and rewritten but not shuffled.
    """
    keys = incoming.select(*key)
    touched = current.join(keys, key, "left_semi")
    newest = latest_by_aggregate(touched.unionByName(incoming), key, order)
    return current.join(keys, key, "left_anti").unionByName(newest)


def run_stream(stream: DataFrame, apply, checkpoint: str) -> None:
    """Apply every available micro-batch, from the progress saved under ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keyed_load_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert streamed rental rows into a keyed rental table, newest ``last_update`` per id.

    Each batch is collapsed to one row per rental id, then merged with the current table
    keeping the newer version of every key, so a late older version never replaces a
    newer one. Progress lives under the store's root; running again with the same store
    resumes where the last run stopped. Returns the keyed table.
    """
    store = store or TableStore.fresh(spark, "rental-stream")
    name, key = "rental_stream", list(RENTAL.key)
    stored = RangedTable(store, name, RENTAL.ddl, key[0], RANGE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.stream_batch(name):
            return
        incoming = latest_by_aggregate(batch, key, RENTAL.order, "rental row")
        staged = stored.stage(incoming, lambda current: merge_versions(current, incoming, key, RENTAL.order))
        store.publish(staged, stream=(name, batch_id))

    run_stream(rental_stream(spark, folder, max_files_per_trigger), apply, f"{store.root}/_streams/{name}")
    return stored.read()


def title_rental_counts_stream(
    spark: SparkSession,
    folder: str,
    source: Source | None = None,
    store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain rentals per film title while rental rows stream in, each rental counted once.

    Inventory and film are fixed tables from ``source`` (default: ``folder``). The store
    keeps, per rental id, the inventory id of its newest version. Per batch only rentals
    whose version is new or newer contribute: +1 to the title of the new copy and -1 to
    the title the old version was counted for, so a re-sent or late row never counts a
    rental twice. The delta per title is merged into the counts table; titles dropping to
    0 disappear. Returns the counts (title, rental_count).
    """
    store = store or TableStore.fresh(spark, "title-stream")
    src = tables(spark, source if source is not None else folder, strict=True)
    copy_titles = (
        keyed(src, "inventory", ["film_id"])
        .filter(F.col("film_id").isNotNull())
        .join(keyed(src, "film", ["title"]), "film_id")
        .select("inventory_id", "title")
    )
    counts, key = "film_rental_count_by_title", ["rental_id"]
    versions = RangedTable(store, "rental_versions", "rental_id bigint, inventory_id bigint, last_update timestamp", key[0], RANGE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.stream_batch(counts):
            return
        incoming = latest_by_aggregate(batch.select("rental_id", "inventory_id", "last_update"), key, "last_update")
        ours = store.stream_batch(counts) >= 0  # counts that a migration stored are not this stream's
        old = versions.read(versions.ranges_in(incoming)).select(
            "rental_id", F.col("inventory_id").alias("old_inventory_id"), F.col("last_update").alias("old_update")
        )
        joined = incoming.join(old, "rental_id", "left")
        changed = joined.filter(F.col("old_update").isNull() | (F.col("last_update") > F.col("old_update")))
        plus = changed.select("inventory_id", F.lit(1).alias("d"))
        minus = changed.filter(F.col("old_update").isNotNull()).select(
            F.col("old_inventory_id").alias("inventory_id"), F.lit(-1).alias("d")
        )
        per_copy = plus.unionByName(minus).groupBy("inventory_id").agg(F.sum("d").alias("d"))
        delta = per_copy.join(copy_titles, "inventory_id").groupBy("title").agg(F.sum("d").alias("d"))
        if ours:
            merged = store.read(counts).join(delta, "title", "full")
            new_counts = merged.select(
                "title", (F.coalesce(F.col("rental_count"), F.lit(0)) + F.coalesce(F.col("d"), F.lit(0))).alias("rental_count")
            )
        else:
            new_counts = delta.select("title", F.col("d").alias("rental_count"))
        new_counts = new_counts.filter(F.col("rental_count") > 0).select(
            "title", F.col("rental_count").cast("bigint").alias("rental_count")
        )
        store.publish(
            {
                **versions.stage(incoming, lambda current: merge_versions(current, incoming, key, "last_update")),
                counts: store.stage(counts, new_counts, ["title"]),
            },
            stream=(counts, batch_id),
        )

    run_stream(rental_stream(spark, folder, max_files_per_trigger), apply, f"{store.root}/_streams/{counts}")
    if not store.has(counts):
        store.create(counts, "title string, rental_count bigint", ["title"])
    return store.read(counts)

