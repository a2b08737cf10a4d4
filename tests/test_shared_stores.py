"""Jobs that meet a store another job created, half-filled or lost a table of."""

from __future__ import annotations

import pytest
from frames import source, table, ts

from reelshift.plans import checks, derived, migrate, reports, runs
from reelshift.sources.store import TableStore
from reelshift.sources.tables import tables
from reelshift.streaming import rentals


@pytest.fixture
def shop(spark):
    return source(
        spark,
        film=[{"film_id": 1, "title": "A", "length": 50, "rental_duration": 2}, {"film_id": 2, "title": "B", "length": 90, "rental_duration": 3}],
        inventory=[{"inventory_id": 10, "film_id": 1, "store_id": 1}, {"inventory_id": 20, "film_id": 2, "store_id": 2}],
        rental=[{"rental_id": i, "inventory_id": 10 if i < 3 else 20, "customer_id": 5, "rental_date": ts(i)} for i in range(4)],
        patron=[{"customer_id": 5, "first_name": "Mo", "last_name": None, "address_id": 7, "store_id": 1, "activebool": True}],
        address=[{"address_id": 7, "address": "Road 1", "city_id": 3, "phone": "123"}],
        city=[{"city_id": 3, "city": "Old", "country_id": 4}],
        country=[{"country_id": 4, "country": "Xoru"}],
    )


@pytest.mark.parametrize("before", ["nothing", "created", "migrated"])
def test_streams_give_the_same_result_on_any_store(spark, sf0001, before):
    store = TableStore.fresh(spark, "test-shared")
    if before == "created":
        migrate.create_tables(store)
    elif before == "migrated":
        migrate.migrate_all(spark, sf0001, store)
    counts = rentals.title_rental_counts_stream(spark, sf0001, store=store)
    expected = derived.build_title_rental_counts(spark, sf0001)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))
    loaded = rentals.keyed_load_stream(spark, sf0001, store=store)
    assert len(loaded.columns) == 7
    assert loaded.count() == loaded.select("rental_id").distinct().count() == tables(spark, sf0001)["rental"].select("rental_id").distinct().count()


def test_a_half_migrated_store_is_completed_before_reports(spark, shop):
    store = TableStore.fresh(spark, "test-half")
    assert [r.table_name for r in migrate.migrate_all(spark, shop, store, only=["film"]).collect()] == ["film"]
    lines = runs.rental_report_suite(spark, shop, store)
    whole = runs.rental_report_suite(spark, shop)
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, whole.collect()))


def test_a_stop_during_the_manifest_write_leaves_the_store_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("a", spark.range(2), ["id"])
    (tmp_path / "store" / "_manifest" / ".v000000000002.json-half.tmp").write_text("")
    again = TableStore(spark, store.root)
    again.write("b", spark.range(3), ["id"])
    assert (again.read("a").count(), again.read("b").count()) == (2, 3)


def test_a_lost_target_shows_all_its_rows_missing(spark, shop):
    store = TableStore.fresh(spark, "test-lost")
    migrate.migrate_all(spark, shop, store, only=["film"])
    found = {r.table_name: r for r in checks.migration_reconcile(spark, shop, TableStore.fresh(spark, "test-none")).collect()}
    assert (found["rental"].source_rows, found["rental"].target_rows, found["rental"].source_only) == (4, 0, 4)


def test_refresh_reads_the_current_city_and_keeps_phones(spark, shop):
    store = TableStore.fresh(spark, "test-refresh")
    migrate.migrate_all(spark, {**shop, "patron": table(spark, "patron", [
        {"customer_id": 5, "first_name": "Mo", "last_name": "Li", "address_id": 7, "store_id": 1, "activebool": True}])}, store)
    store.write("city", spark.createDataFrame([(3, "New", 4)], "city_id bigint, city string, country_id bigint"), ["city_id"])
    derived.refresh_derived_tables(spark, shop, store)
    row = store.read("customer_list").first()
    assert (row.city, row.phone, row.name) == ("New", "123", "Mo Li")


def test_overdue_rentals_at_a_moment(spark, shop):
    rows = reports.overdue_rentals_as_of(spark, shop, as_of="2024-01-04 00:01:00").collect()
    # Film A is due after two days, film B after three: rental 3 was due at 00:03 on the fourth.
    assert sorted((r.rental_id, r.title, r.days_overdue, r.name, r.phone) for r in rows) == [(i, "A", 1 if i < 2 else 0, "Mo ", "123") for i in range(3)]


def test_created_tables_are_listed(spark, shop):
    rows = {r.table_name: r for r in migrate.create_target_tables(spark, shop).collect()}
    assert rows["inventory"].key_columns == ["inventory_id"] and rows["inventory"].row_count == 0
    assert rows["inventory"].columns == ["inventory_id bigint", "store_id bigint", "film_id bigint"]


def test_a_column_missing_from_a_replaced_file_is_an_error(spark, tmp_path):
    path = str(tmp_path / "city.parquet")
    spark.createDataFrame([(1, "a", 2, ts(0))], "city_id bigint, city string, country_id bigint, last_update timestamp").write.parquet(path)
    assert tables(spark, str(tmp_path))["city"].count() == 1
    spark.createDataFrame([(1, "a", ts(0))], "city_id bigint, city string, last_update timestamp").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="country_id"):
        tables(spark, str(tmp_path))["city"]
