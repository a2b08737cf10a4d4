"""Loading only newer source rows, and two writers at one store."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import source, table, ts
from sql_results import assert_matches_sql

from reelshift.plans import changes, migrate, mutations
from reelshift.sources.store import ConcurrentChange, TableStore, write_small_file

YEAR = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_changes_lead_to_what_a_whole_migration_stores(spark, folder, request):
    folder = request.getfixturevalue(folder)
    store = TableStore.fresh(spark, "test-changes")
    changes.migrate_until(spark, folder, store, YEAR)
    report = changes.migrate_changes(spark, folder, store)
    assert_matches_sql(report, folder, changes.changes_sql("2025-01-01"))
    for name, sql in {**migrate.MIGRATE_SQL, "store": migrate.MIGRATE_STORE_SQL}.items():
        assert_matches_sql(store.read(name), folder, sql)
    before = store.manifest()
    again = {tuple(r)[1:3] for r in changes.migrate_changes(spark, folder, store).collect()}
    assert again == {(0, 0)} and store.manifest() == before


def test_a_resent_row_replaces_its_older_version_once(spark):
    store = TableStore.fresh(spark, "test-resent")
    old = {"rental_id": 1, "inventory_id": 5, "last_update": ts(1)}
    first = source(spark, rental=[old, {"rental_id": 2, "last_update": None}])
    counts = lambda src: {r.table_name: tuple(r)[1:] for r in changes.migrate_changes(spark, src, store).collect()}
    assert counts(first)["rental"] == (2, 0, 2)
    newer = [{**old, "inventory_id": 6, "last_update": ts(3)}, {"rental_id": 3, "last_update": ts(2)}]
    later = {**first, "rental": first["rental"].union(table(spark, "rental", [*newer, newer[0]]))}
    assert counts(later)["rental"] == (1, 1, 3)
    assert counts(later)["rental"] == (0, 0, 3)
    assert {r.rental_id: r.inventory_id for r in store.read("rental").collect()} == {1: 6, 2: None, 3: None}


def test_two_writers_lose_no_change(spark, sf0001):
    root = TableStore.fresh(spark, "test-writers").root
    migrate.migrate_staff(spark, sf0001, TableStore(spark, root))
    one, other = TableStore(spark, root), TableStore(spark, root)
    assert one.has("staff") and other.has("staff")  # both have read the same state
    change = lambda i: spark.createDataFrame([(i, f"made-up-{i}")], "staff_id bigint, password string")
    mutations.staff_password_reset(spark, sf0001, change(1), store=one)
    with pytest.raises(ConcurrentChange):
        mutations.staff_password_reset(spark, sf0001, change(2), store=other)
    other.refresh()
    mutations.staff_password_reset(spark, sf0001, change(2), store=other)
    found = {r.staff_id: r.password for r in TableStore(spark, root).read("staff").collect()}
    assert (found[1], found[2]) == ("made-up-1", "made-up-2")


def test_writers_of_different_tables_do_not_disturb_each_other(spark):
    root = TableStore.fresh(spark, "test-tables").root
    one, other = TableStore(spark, root), TableStore(spark, root)
    assert not one.names() and not other.names()
    one.write("a", spark.range(2), ["id"])
    other.write("b", spark.range(3), ["id"])
    assert TableStore(spark, root).names() == ["a", "b"]


def test_a_small_file_is_never_replaced(spark, tmp_path):
    write_small_file(spark, str(tmp_path / "f"), "first")
    with pytest.raises(FileExistsError):
        write_small_file(spark, str(tmp_path / "f"), "second")
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["f"]
    assert (tmp_path / "f").read_text() == "first"
