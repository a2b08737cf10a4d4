"""The snapshot store: units of several tables, interrupted writes and resumed migrations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelshift.plans import migrate
from reelshift.sources.store import TableStore


def snapshot(store: TableStore, names):
    return {n: sorted(map(tuple, store.read(n).collect())) for n in names}


def test_unit_is_all_or_nothing(spark):
    store = TableStore.fresh(spark, "test-unit")
    store.write("a", spark.range(3).withColumnRenamed("id", "k"), ["k"])
    good = spark.range(5).withColumnRenamed("id", "k")
    bad = spark.range(5).withColumnRenamed("id", "k").withColumn(
        "k", F.when(F.col("k") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("k")).cast("bigint")
    )
    with pytest.raises(Exception, match="boom"):
        store.write_together({"a": (good, ["k"]), "b": (bad, ["k"])})
    assert store.read("a").count() == 3
    assert not store.has("b")


def test_readers_never_see_an_unpublished_snapshot(spark):
    store = TableStore.fresh(spark, "test-half")
    store.write("a", spark.range(2).withColumnRenamed("id", "k"), ["k"])
    store.stage("a", spark.range(100).withColumnRenamed("id", "k"), ["k"])
    assert store.read("a").count() == 2


def test_resumed_migration_equals_one_run(spark, sf0001):
    whole = TableStore.fresh(spark, "test-whole")
    expected = sorted(map(tuple, migrate.migrate_all(spark, sf0001, whole, mode="replace").collect()))

    store = TableStore.fresh(spark, "test-resume")
    migrate.migrate_all(spark, sf0001, store, mode="replace", run_id="r1", only=["film", "inventory", "rental"])
    # A stop in the middle of writing a target leaves a snapshot nobody published.
    store.stage("payment", spark.createDataFrame([(1, 1, 1, 1.0)], migrate.TARGETS["payment"].ddl), ["payment_id"])
    assert set(store.completed("r1")) == {"film", "inventory", "rental"}
    resumed = sorted(map(tuple, migrate.migrate_restart(spark, sf0001, store, run_id="r1").collect()))
    assert resumed == expected
    names = [n for n, _ in expected]
    assert snapshot(store, names) == snapshot(whole, names)
    again = sorted(map(tuple, migrate.migrate_restart(spark, sf0001, store, run_id="r1").collect()))
    assert again == expected


def test_migrating_twice_is_idempotent(spark, sf0001):
    store = TableStore.fresh(spark, "test-twice")
    first = sorted(map(tuple, migrate.migrate_all(spark, sf0001, store).collect()))
    before = snapshot(store, [n for n, _ in first])
    second = sorted(map(tuple, migrate.migrate_all(spark, sf0001, store).collect()))
    assert first == second
    assert snapshot(store, [n for n, _ in first]) == before


def test_create_keeps_existing_data(spark):
    store = TableStore.fresh(spark, "test-create")
    assert store.create("t", "k bigint, v string", ["k"])
    assert store.read("t").count() == 0
    store.write("t", spark.createDataFrame([(1, "x")], "k bigint, v string"), ["k"])
    assert not store.create("t", "k bigint, v string", ["k"])
    assert store.read("t").count() == 1


def test_refresh_after_purge_reflects_the_deletes(spark, sf001):
    from sql_results import assert_matches_sql
    from reelshift.plans import derived, mutations
    from reelshift.plans.common import LATEST

    store = TableStore.fresh(spark, "test-refresh")
    migrate.migrate_all(spark, sf001, store)
    stale = store.read("film_rental_count_by_title").agg(F.sum("rental_count")).first()[0]
    mutations.short_film_purge(spark, sf001, store=store).collect()
    derived.refresh_derived_tables(spark, sf001, store).collect()
    fresh = store.read("film_rental_count_by_title")
    purged_counts = f"""
    SELECT f.title, count(*) AS rental_count
    FROM {LATEST['rental']} r JOIN {LATEST['inventory']} i USING (inventory_id) JOIN {LATEST['film']} f USING (film_id)
    WHERE f.length IS NULL OR f.length >= 60
    GROUP BY f.title
    """
    assert_matches_sql(fresh, sf001, purged_counts)
    assert fresh.agg(F.sum("rental_count")).first()[0] < stale


def test_purging_twice_deletes_nothing_more(spark, sf0001):
    from reelshift.plans import mutations

    store = TableStore.fresh(spark, "test-purge-twice")
    first = {r["table_name"]: r for r in mutations.short_film_purge(spark, sf0001, store=store).collect()}
    second = {r["table_name"]: r for r in mutations.short_film_purge(spark, sf0001, store=store).collect()}
    assert first["film"]["deleted_rows"] > 0
    assert all(second[n]["deleted_rows"] == 0 for n in second)
    assert all(second[n]["kept_rows"] == first[n]["kept_rows"] for n in second)
    edges = mutations.cascade_delete_edges(spark, sf0001, store=store).collect()
    assert {r["table_name"] for r in edges} == {"film", "inventory", "rental", "payment"}
    assert store.read("film").count() == first["film"]["kept_rows"]


def test_checks_and_export_run_twice_on_one_store(spark, sf0001):
    from reelshift.plans import checks, export

    store = TableStore.fresh(spark, "test-twice-checks")
    first = sorted(map(tuple, checks.key_check(spark, sf0001, store).collect()))
    assert sorted(map(tuple, checks.key_check(spark, sf0001, store).collect())) == first
    lines = sorted(map(tuple, export.format_export(spark, sf0001, store).collect()))
    assert sorted(map(tuple, export.format_export(spark, sf0001, store).collect())) == lines
    assert len(lines) == 12 and lines[1][1] == "-" * 144
