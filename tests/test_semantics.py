"""Edge cases of the report, migration and mutation rules on small hand-built tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import source, ts
from reelshift.functions.columns import uuid_from_id
from reelshift.operators.keyed import apply_changes, keyed_load, latest_per_key
from reelshift.plans import checks, derived, migrate, mutations, reports
from reelshift.sources.store import TableStore
from reelshift.sources.tables import tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ties_go_to_the_smaller_id(spark):
    src = source(
        spark,
        rental=[{"rental_id": i, "inventory_id": 1, "customer_id": c, "rental_date": ts(0)} for i, c in enumerate([3, 3, 1, 1, 2, 2])],
    )
    top = reports.top_renters(spark, src, k=2)
    assert [r["customer_id"] for r in top.collect()] == [1, 2]


def test_namesakes_stay_apart_by_id_and_merge_by_name(spark):
    src = source(
        spark,
        actor=[
            {"actor_id": 1, "first_name": "Ann", "last_name": "Lee"},
            {"actor_id": 2, "first_name": "Ann", "last_name": "Lee"},
        ],
        film_actor=[{"actor_id": 1, "film_id": f} for f in (1, 2)] + [{"actor_id": 2, "film_id": f} for f in (2, 3)],
    )
    by_id = reports.top_actors(spark, src)
    assert rows(by_id, "film_count") == [(2,), (2,)]
    by_name = reports.top_actor_names(spark, src)
    assert rows(by_name, "name", "film_count") == [("Ann Lee", 3)]


def test_customer_without_payments_is_zero_by_id_and_null_first_by_name(spark):
    src = source(
        spark,
        patron=[
            {"customer_id": 1, "store_id": 1, "first_name": "Ann", "last_name": "Lee", "activebool": True},
            {"customer_id": 2, "store_id": 1, "first_name": "Bo", "last_name": "Ng", "activebool": True},
        ],
        payment=[{"payment_id": 1, "customer_id": 1, "amount": 5, "payment_date": ts(1)}],
    )
    spenders = reports.top_spenders(spark, src).collect()
    assert [(r["customer_id"], r["revenue"]) for r in spenders] == [(1, 5.0), (2, 0.0)]
    names = reports.top_spender_names(spark, src).collect()
    assert [(r["name"], r["revenue"]) for r in names] == [("Bo Ng", None), ("Ann Lee", 5.0)]


def test_null_customer_group_counts_rows_or_zero(spark):
    src = source(
        spark,
        rental=[{"rental_id": i, "inventory_id": 1, "customer_id": None, "rental_date": ts(0)} for i in range(3)]
        + [{"rental_id": 9, "inventory_id": 1, "customer_id": 5, "rental_date": ts(0)}],
    )
    by_id = {r["customer_id"]: r["rental_count"] for r in reports.top_renters(spark, src).collect()}
    assert by_id == {None: 3, 5: 1}
    source_twin = {r["customer_id"]: r["rental_count"] for r in reports.top_renters_source(spark, src).collect()}
    assert source_twin == {None: 0, 5: 1}


def test_money_is_exact_decimal_then_float_in_targets(spark):
    src = source(
        spark,
        payment=[{"payment_id": 1, "customer_id": 1, "staff_id": 1, "amount": Decimal("4.99"), "payment_date": ts(0)}],
        staff=[{"staff_id": 1, "first_name": "S", "last_name": "T"}],
    )
    target = migrate.migrate_payment(spark, src).collect()[0]
    assert target["amount"] == pytest.approx(4.989999771118164, abs=1e-12)
    assert reports.revenue_per_staff(spark, src).collect()[0]["revenue"] == 4.99


def test_uuid_text_and_negative_ids(spark):
    df = spark.createDataFrame([(1000,), (1,), (None,)], "id bigint")
    got = [r[0] for r in df.select(uuid_from_id("id")).collect()]
    assert got == ["00000000-0000-0000-0000-0000000003e8", "00000000-0000-0000-0000-000000000001", None]
    with pytest.raises(Exception, match="negative id"):
        spark.createDataFrame([(-1,)], "id bigint").select(uuid_from_id("id")).collect()


def test_update_of_missing_key_inserts_or_is_ignored(spark):
    target = spark.createDataFrame([(1, "a", 10)], "k bigint, name string, n bigint")
    change = spark.createDataFrame([(2, "b")], "k bigint, name string")
    assert rows(apply_changes(target, change, ["k"]), "k", "name", "n") == [(1, "a", 10), (2, "b", None)]
    assert rows(apply_changes(target, change, ["k"], insert_missing=False), "k", "name", "n") == [(1, "a", 10)]


def test_change_to_null_is_applied_and_unnamed_columns_kept(spark):
    target = spark.createDataFrame([(1, "a", 10)], "k bigint, name string, n bigint")
    change = spark.createDataFrame([(1, None)], "k bigint, name string")
    assert rows(apply_changes(target, change, ["k"]), "k", "name", "n") == [(1, None, 10)]


def test_conflicting_changes_and_null_keys_fail(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, name string")
    twice = spark.createDataFrame([(1, "x"), (1, "y")], "k bigint, name string")
    with pytest.raises(Exception, match="conflicting"):
        apply_changes(target, twice, ["k"]).collect()
    same_twice = spark.createDataFrame([(1, "x"), (1, "x")], "k bigint, name string")
    assert rows(apply_changes(target, same_twice, ["k"]), "k", "name") == [(1, "x")]
    null_key = spark.createDataFrame([(None, "x")], "k bigint, name string")
    with pytest.raises(Exception, match="NULL key"):
        apply_changes(target, null_key, ["k"]).collect()


def test_keyed_load_newest_version_wins_and_conflicts_need_an_order(spark):
    rows_in = spark.createDataFrame(
        [(1, "old", ts(1)), (1, "new", ts(2)), (1, "new", ts(2)), (2, "only", ts(1))], "k bigint, v string, t timestamp"
    )
    assert rows(keyed_load(None, rows_in, ["k"], "t"), "k", "v") == [(1, "new"), (2, "only")]
    with pytest.raises(Exception, match="conflicting"):
        keyed_load(None, rows_in.drop("t"), ["k"]).collect()
    target = spark.createDataFrame([(3, "kept", ts(0)), (1, "replaced", ts(9))], "k bigint, v string, t timestamp")
    assert rows(keyed_load(target, rows_in, ["k"], "t"), "k", "v") == [(1, "new"), (2, "only"), (3, "kept")]


def test_customer_list_and_status_view_read_different_flags(spark):
    src = source(
        spark,
        patron=[
            {"customer_id": 1, "store_id": 1, "first_name": "A", "last_name": None, "address_id": 1, "activebool": True, "active": 0}
        ],
        address=[{"address_id": 1, "address": "x", "city_id": 1}],
        city=[{"city_id": 1, "city": "c", "country_id": 1}],
        country=[{"country_id": 1, "country": "k"}],
    )
    listed = derived.customer_list_frame(tables(spark, src))
    row = listed.collect()[0]
    assert row["notes"] == "active" and row["name"] is None
    view = reports.customer_status_view(spark, src).collect()[0]
    assert view["notes"] == "inactive" and view["name"] == "A "


def test_broken_address_chain_drops_the_customer(spark):
    src = source(
        spark,
        patron=[
            {"customer_id": 1, "store_id": 1, "first_name": "A", "last_name": "B", "address_id": 1, "activebool": True},
            {"customer_id": 2, "store_id": 1, "first_name": "C", "last_name": "D", "address_id": 2, "activebool": True},
            {"customer_id": 3, "store_id": 1, "first_name": "E", "last_name": "F", "address_id": None, "activebool": True},
        ],
        address=[{"address_id": 1, "address": "x", "city_id": 1}, {"address_id": 2, "address": "y", "city_id": 7}],
        city=[{"city_id": 1, "city": "c", "country_id": 1}],
        country=[{"country_id": 1, "country": "k"}],
    )
    assert rows(reports.customer_status_view(spark, src), "id") == [(1,)]


def test_film_in_two_categories_counts_in_both(spark):
    src = source(
        spark,
        film=[{"film_id": 1, "title": "T", "language_id": 1, "rental_duration": 3, "rental_rate": 1, "replacement_cost": 1, "fulltext": ""}],
        film_category=[
            {"film_id": 1, "category_id": 1, "category_name": "Drama"},
            {"film_id": 1, "category_id": 2, "category_name": "Comedy"},
        ],
        inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
        rental=[{"rental_id": 1, "inventory_id": 1, "customer_id": 1, "rental_date": ts(0)}],
    )
    counts = reports.top_categories_live(spark, src)
    assert rows(counts, "name", "rental_count") == [("Comedy", 1), ("Drama", 1)]


def _purge_source(spark):
    films = [
        {"film_id": i, "title": f"F{i}", "length": n, "language_id": 1, "rental_duration": 3, "rental_rate": 1,
         "replacement_cost": 1, "fulltext": ""}
        for i, n in [(1, 59), (2, 60), (3, None)]
    ]
    return source(
        spark,
        film=films,
        inventory=[{"inventory_id": i, "film_id": i, "store_id": 1} for i in (1, 2, 3)],
        rental=[{"rental_id": 10 + i, "inventory_id": i, "customer_id": 1, "rental_date": ts(0)} for i in (1, 2, 3)],
        payment=[{"payment_id": 100 + i, "rental_id": 10 + i, "customer_id": 1, "amount": 1, "payment_date": ts(0)} for i in (1, 2, 3)],
    )


def test_purge_takes_only_the_short_chain(spark):
    src = _purge_source(spark)
    doomed = rows(mutations.cascade_delete(spark, src), "table_name", "key_id")
    assert doomed == [("film", 1), ("inventory", 1), ("rental", 11)]
    summary = {r["table_name"]: r for r in mutations.short_film_purge(spark, src).collect()}
    assert summary["film"]["deleted_rows"] == 1 and summary["film"]["kept_rows"] == 2
    assert summary["film"]["residual_rows"] == 0
    assert summary["rental"]["orphan_rows"] == 0
    edges = {r["table_name"]: (r["deleted_rows"], r["kept_rows"]) for r in mutations.cascade_delete_edges(spark, src).collect()}
    assert edges == {"film": (1, 2), "inventory": (1, 2), "rental": (1, 2), "payment": (1, 2)}


def test_orphan_check_sees_rentals_left_behind(spark):
    src = _purge_source(spark)
    partial = {**src, "film": src["film"].filter("film_id <> 1"), "inventory": src["inventory"].filter("inventory_id <> 1")}
    assert rows(checks.orphan_rentals(spark, partial), "rental_id") == [(11,)]
    assert rows(checks.residual_rows(spark, src), "film_id") == [(1,)]


def test_cascade_terminates_on_a_cycle(spark):
    from reelshift.operators.delete import cascade_doomed
    from reelshift.schema import Edge

    a = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "id bigint, ref bigint")
    doomed = cascade_doomed(spark, {"a": a}, {"a": ["id"]}, "a", F.col("id") == 1, [Edge("a", "ref", "a", "id")])
    assert rows(doomed["a"], "id") == [(1,), (2,)]


def test_unknown_country_fails_and_writes_nothing(spark):
    src = source(spark, country=[{"country_id": 1, "country": "Xoru"}], city=[{"city_id": 1, "city": "b", "country_id": 1}],
                 address=[{"address_id": 1, "city_id": 1}], inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}])
    store = TableStore.fresh(spark, "test-open")
    with pytest.raises(LookupError):
        mutations.store_opening(
            spark, src, country="Nowhere", city_id=9, city="c", address_id=9, address="a", store_id=3,
            manager_staff_id=1, store=store,
        )
    assert store.names() == []


def test_store_opening_moves_every_copy(spark):
    src = source(
        spark,
        country=[{"country_id": 4, "country": "Xoru"}, {"country_id": 2, "country": "Xoru"}],
        inventory=[{"inventory_id": i, "film_id": i if i % 2 else None, "store_id": 1 + i % 3} for i in range(6)],
    )
    store = TableStore.fresh(spark, "test-open")
    out = mutations.store_opening(
        spark, src, country="Xoru", city_id=9, city="c", address_id=9, address="a", store_id=11,
        manager_staff_id=1, store=store,
    )
    assert rows(out, "phase", "store_id") == [("after", 11), ("before", 1), ("before", 2), ("before", 3)]
    assert rows(store.read("city"), "city_id", "country_id") == [(9, 2)]
    inv = store.read("inventory")
    assert inv.count() == 6 and rows(inv.select("store_id").distinct(), "store_id") == [(11,)]
    assert rows(store.read("store"), "store_id", "manager_staff_id", "address_id") == [(11, 1, 9)]


def test_upsert_keeps_target_only_rows_and_replace_drops_them(spark, sf0001):
    store = TableStore.fresh(spark, "test-modes")
    migrate.migrate_all(spark, sf0001, store)
    extra = spark.createDataFrame([(999999, 1, 1)], "inventory_id bigint, store_id bigint, film_id bigint")
    store.write("inventory", store.read("inventory").unionByName(extra), ["inventory_id"])
    migrate.migrate_all(spark, sf0001, store, mode="upsert")
    assert store.read("inventory").filter("inventory_id = 999999").count() == 1
    migrate.migrate_all(spark, sf0001, store, mode="replace")
    assert store.read("inventory").filter("inventory_id = 999999").count() == 0


def test_latest_per_key_is_deterministic_on_ties(spark):
    df = spark.createDataFrame([(1, "a", ts(1)), (1, "b", ts(1))], "k bigint, v string, t timestamp")
    assert [r["v"] for r in latest_per_key(df, ["k"], "t").collect()] == ["b"]


def test_missing_declared_column_is_an_error(spark):
    from reelshift.plans.basics import source_extract

    src = source(spark)
    src["rental"] = src["rental"].drop("return_date")
    with pytest.raises(ValueError, match="return_date"):
        source_extract(spark, src)


def test_key_check_counts_and_quarantines(spark):
    src = source(
        spark,
        city=[
            {"city_id": 1, "city": "a", "country_id": 1},
            {"city_id": 1, "city": "a", "country_id": 1},
            {"city_id": 2, "city": "b", "country_id": 1},
            {"city_id": 2, "city": "B", "country_id": 1},
            {"city_id": None, "city": "c", "country_id": 1},
            {"city_id": None, "city": "c", "country_id": 1},
        ],
        rental=[
            {"rental_id": 7, "inventory_id": 1, "rental_date": ts(0), "last_update": ts(0)},
            {"rental_id": 7, "inventory_id": 1, "rental_date": ts(0), "last_update": ts(5)},
        ],
    )
    store = TableStore.fresh(spark, "test-keys")
    out = {r["table_name"]: r for r in checks.key_check(spark, src, store).collect()}
    city = out["city"]
    assert (city["rows"], city["distinct_keys"], city["null_key_rows"], city["repeated_rows"], city["conflict_keys"]) == (
        6,
        2,
        2,
        2,
        1,
    )
    assert (out["rental"]["conflict_keys"], out["rental"]["repeated_rows"]) == (1, 0)
    quarantined = sorted(((r["city_id"], r["city"]) for r in store.read("city_quarantine").collect()), key=repr)
    assert quarantined == sorted([(None, "c"), (2, "B"), (2, "b")], key=repr)
    assert store.read("rental_quarantine").count() == 0


def test_overdue_counts_late_returns_and_open_rentals(spark):
    src = source(
        spark,
        film=[{"film_id": 1, "title": "T", "language_id": 1, "rental_duration": 3, "rental_rate": 1, "replacement_cost": 1, "fulltext": ""}],
        inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 4}, {"inventory_id": 2, "film_id": None, "store_id": 4}],
        rental=[
            {"rental_id": 1, "inventory_id": 1, "rental_date": ts(0), "return_date": ts(60 * 24 * 2)},
            {"rental_id": 2, "inventory_id": 1, "rental_date": ts(0), "return_date": ts(60 * 24 * 5)},
            {"rental_id": 3, "inventory_id": 1, "rental_date": ts(0), "return_date": None, "last_update": ts(1)},
            {"rental_id": 3, "inventory_id": 1, "rental_date": ts(0), "return_date": None},
            {"rental_id": 4, "inventory_id": 2, "rental_date": ts(0), "return_date": ts(60 * 24 * 9)},
            {"rental_id": 5, "inventory_id": 99, "rental_date": ts(0), "return_date": None},
        ],
    )
    out = reports.overdue_rentals(spark, src).collect()
    assert [(r["store_id"], r["month"], r["rentals"], r["returned_late"], r["still_out"]) for r in out] == [
        (4, "2024-01", 4, 1, 1)
    ]


def test_revenue_per_store_keeps_unknown_customers_apart(spark):
    src = source(
        spark,
        patron=[{"customer_id": 1, "store_id": 2, "first_name": "A", "activebool": True}],
        payment=[
            {"payment_id": 1, "customer_id": 1, "amount": 2, "payment_date": ts(0)},
            {"payment_id": 1, "customer_id": 1, "amount": 2, "payment_date": ts(0)},
            {"payment_id": 2, "customer_id": None, "amount": 3, "payment_date": ts(0)},
            {"payment_id": 3, "customer_id": 77, "amount": 4, "payment_date": ts(0)},
        ],
    )
    got = {r["store_id"]: (r["payments"], r["revenue"]) for r in reports.revenue_per_store(spark, src).collect()}
    assert got == {2: (1, 2.0), None: (2, 7.0)}


def test_migration_collapses_keys_even_where_the_extract_promises_one_row(spark):
    film = {"title": "T", "language_id": 1, "rental_duration": 3, "rental_rate": 1, "replacement_cost": 1, "fulltext": ""}
    src = source(
        spark,
        film=[
            {**film, "film_id": 1, "title": "OLD", "last_update": ts(1)},
            {**film, "film_id": 1, "title": "NEW", "last_update": ts(2)},
            {**film, "film_id": 2, "last_update": ts(1)},
        ],
    )
    migrated = migrate.migrate_film(spark, src)
    assert rows(migrated, "film_id", "title") == [(1, "NEW"), (2, "T")]


def test_extract_runs_a_source_query_with_declared_columns(spark, sf0001):
    from reelshift.sources.tables import extract

    df = extract(
        spark,
        "rental_id bigint, customer_id bigint",
        query="SELECT rental_id, customer_id, staff_id FROM rental WHERE customer_id IS NULL",
        source=sf0001,
    )
    assert df.columns == ["rental_id", "customer_id"]
    got = df.collect()
    assert got and all(r["customer_id"] is None for r in got)
    with pytest.raises(ValueError, match="exactly one"):
        extract(spark, "rental_id bigint", source=sf0001)
    with pytest.raises(Exception):
        extract(spark, "rental_id bigint", table="no_such_table", source=sf0001).collect()


def test_export_file_holds_the_lines_in_order_and_never_cuts(spark, tmp_path):
    from reelshift.plans import export

    long_address = "9" * 60 + " Very Long Avenue"
    src = source(
        spark,
        patron=[
            {"customer_id": 2, "store_id": 1, "first_name": "A", "last_name": "B", "address_id": 1, "activebool": True},
            {"customer_id": 1, "store_id": 12, "first_name": "C", "last_name": None, "address_id": 1, "activebool": False},
        ],
        address=[{"address_id": 1, "address": long_address, "city_id": 1, "postal_code": "00123", "phone": None}],
        city=[{"city_id": 1, "city": "c", "country_id": 1}],
        country=[{"country_id": 1, "country": "k"}],
    )
    out = str(tmp_path / "preview.txt")
    lines = [r["line"] for r in export.format_export(spark, src, path=out).orderBy("line_no").collect()]
    assert [r["value"] for r in spark.read.text(out).collect()] == lines
    assert lines[0].startswith("id   name                  address")
    assert lines[1] == "-" * 144
    assert lines[2].startswith("1    ") and long_address in lines[2] and "00123" in lines[2]
    assert lines[2].endswith("12")
    assert lines[3].startswith("2    A B")


def test_a_customer_with_a_third_of_all_rentals_is_counted_exactly(spark):
    import random
    from collections import Counter

    rng = random.Random(5)
    rentals = []
    for i in range(3000):
        customer = 1 if rng.random() < 1 / 3 else rng.choice([None, *range(2, 60)])
        rentals.append({"rental_id": i, "inventory_id": rng.randrange(40), "customer_id": customer, "rental_date": ts(0)})
    resent = [dict(r, last_update=ts(9)) for r in rentals[:300]]
    src = source(spark, rental=rentals + resent)
    expected = Counter(r["customer_id"] for r in rentals)
    want = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:10]
    got = [(r["customer_id"], r["rental_count"]) for r in reports.top_renters(spark, src).collect()]
    assert got == want
    assert got[0][0] == 1
