"""Streaming jobs: rows in any order and batch size, repeats, late versions, restarts."""

from __future__ import annotations

import random
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from sql_results import assert_matches_sql
from reelshift.plans import basics, derived
from reelshift.sources.store import TableStore
from reelshift.streaming import charts, rentals
from reelshift.streaming.ranges import RangedTable


def split_rentals(src_dir: str, parts: int, seed: int = 7) -> tuple[str, list[Path]]:
    """Copy the source tables and cut rental into shuffled, partly repeated files."""
    out = Path(tempfile.mkdtemp(prefix="rentals-"))
    for f in Path(src_dir).glob("*.parquet"):
        if f.name != "rental.parquet":
            shutil.copy(f, out / f.name)
    table = pq.read_table(Path(src_dir) / "rental.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    order += order[: len(order) // 10]  # a tenth of the rows arrive twice
    chunks = [order[i::parts] for i in range(parts)]
    folder = out / "rental.parquet"
    folder.mkdir()
    files = []
    for i, idx in enumerate(chunks):
        path = out / f"part-{i:03d}.parquet"
        pq.write_table(table.take(idx), path)
        files.append(path)
    return str(out), files


def test_keyed_stream_equals_batch_load_after_a_restart(spark, sf0001):
    folder, files = split_rentals(sf0001, 6)
    stream_dir = Path(folder) / "rental.parquet"
    store = TableStore.fresh(spark, "test-stream")
    for f in files[:3]:
        shutil.copy(f, stream_dir / f.name)
    rentals.keyed_load_stream(spark, folder, store, max_files_per_trigger=1)
    first_batch = store.stream_batch("rental_stream")
    assert first_batch >= 0
    for f in files[3:]:
        shutil.copy(f, stream_dir / f.name)
    result = rentals.keyed_load_stream(spark, folder, store, max_files_per_trigger=2)
    assert store.stream_batch("rental_stream") > first_batch
    assert_matches_sql(result, sf0001, basics.KEYED_LOAD_SQL)


def test_title_counts_stream_counts_each_rental_once(spark, sf0001):
    folder, files = split_rentals(sf0001, 5, seed=11)
    stream_dir = Path(folder) / "rental.parquet"
    store = TableStore.fresh(spark, "test-title-stream")
    for f in files[:2]:
        shutil.copy(f, stream_dir / f.name)
    rentals.title_rental_counts_stream(spark, folder, store=store, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, stream_dir / f.name)
    result = rentals.title_rental_counts_stream(spark, folder, store=store, max_files_per_trigger=1)
    assert_matches_sql(result, sf0001, derived.TITLE_COUNTS_SQL)


def test_merge_keeps_newer_versions_and_passes_other_rows_through(spark):
    from frames import ts

    ddl = "rental_id bigint, inventory_id bigint, last_update timestamp"
    current = spark.createDataFrame([(1, 10, ts(5)), (2, 20, ts(5)), (3, 30, ts(5))], ddl)
    # A late older version of 1, a newer version of 2, an exact repeat of 3 and a new rental 4.
    incoming = spark.createDataFrame([(1, 11, ts(1)), (2, 21, ts(9)), (3, 30, ts(5)), (4, 40, ts(2))], ddl)
    merged = rentals.merge_versions(current, incoming, ["rental_id"], "last_update")
    got = sorted((r["rental_id"], r["inventory_id"]) for r in merged.collect())
    assert got == [(1, 10), (2, 21), (3, 30), (4, 40)]


def test_charts_follow_late_rentals_and_a_restart(spark, sf0001):
    folder, files = split_rentals(sf0001, 3, seed=5)
    stream_dir = Path(folder) / "rental.parquet"
    store = TableStore.fresh(spark, "test-charts")
    shutil.copy(files[0], stream_dir / files[0].name)
    charts.recent_top_titles_stream(spark, folder, store=store)
    for f in files[1:]:
        shutil.copy(f, stream_dir / f.name)
    result = charts.recent_top_titles_stream(spark, folder, store=store, max_files_per_trigger=1)
    assert_matches_sql(result, sf0001, charts.RECENT_TOP_TITLES_SQL)


def test_a_batch_rewrites_only_the_ranges_it_names(spark):
    store = TableStore.fresh(spark, "test-ranges")
    table = RangedTable(store, "t", "id bigint, v bigint", "id", 10)
    load = lambda rows: store.publish(table.stage(rows, lambda old: old.join(rows, "id", "left_anti").unionByName(rows)))
    load(spark.range(35).selectExpr("id", "0L AS v"))
    before = {n: store.manifest()["tables"][n]["path"] for n in store.names()}
    load(spark.createDataFrame([(12, 1), (40, 1)], "id bigint, v bigint"))
    after = {n: store.manifest()["tables"][n]["path"] for n in store.names()}
    assert {n for n in after if before.get(n) != after[n]} == {"t/1", "t/4"}
    assert sorted(map(tuple, table.read().collect())) == [(i, int(i in (12, 40))) for i in [*range(35), 40]]
    assert table.read([1]).count() == 10
