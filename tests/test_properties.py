"""Properties that hold for any input, checked on generated small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelshift.functions.columns import uuid_from_id
from reelshift.operators.delete import cascade_doomed, remove_keys, split_by_predicate
from reelshift.operators.keyed import apply_changes, keyed_load
from reelshift.plans.checks import orphan_rentals_frame
from reelshift.plans.mutations import relocate_inventory
from reelshift.schema import PURGE_EDGES

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=30)
maybe = st.one_of(st.none(), st.integers(min_value=0, max_value=30))


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(st.tuples(keys, maybe), max_size=20), st.lists(st.tuples(keys, maybe), max_size=20, unique_by=lambda r: r[0]))
def test_upsert_is_idempotent(spark, target_rows, change_rows):
    target = spark.createDataFrame(list({k: (k, v) for k, v in target_rows}.values()), "k bigint, v bigint")
    changes = spark.createDataFrame(change_rows, "k bigint, v bigint")
    once = apply_changes(target, changes, ["k"])
    twice = apply_changes(once, changes, ["k"])
    assert as_set(once) == as_set(twice)
    loaded = keyed_load(target, changes, ["k"])
    assert as_set(keyed_load(loaded, changes, ["k"])) == as_set(loaded)


@SETTINGS
@given(st.lists(st.tuples(keys, maybe), max_size=30, unique_by=lambda r: r[0]))
def test_kept_and_deleted_partition_the_input(spark, film_rows):
    films = spark.createDataFrame(film_rows, "film_id bigint, length bigint")
    kept, deleted = split_by_predicate(films, F.col("length") < 15)
    assert sorted(as_set(kept) + as_set(deleted), key=repr) == as_set(films)
    assert all(r["length"] is not None and r["length"] < 15 for r in deleted.collect())


@SETTINGS
@given(
    st.lists(st.tuples(keys, maybe), max_size=15, unique_by=lambda r: r[0]),
    st.lists(st.tuples(keys, maybe), max_size=20, unique_by=lambda r: r[0]),
    st.lists(st.tuples(keys, maybe), max_size=25, unique_by=lambda r: r[0]),
)
def test_cascade_adds_no_orphan(spark, film_rows, copy_rows, rental_rows):
    film = spark.createDataFrame(film_rows, "film_id bigint, length bigint")
    inventory = spark.createDataFrame(copy_rows, "inventory_id bigint, film_id bigint")
    rental = spark.createDataFrame(rental_rows, "rental_id bigint, inventory_id bigint")
    frames = {"film": film, "inventory": inventory, "rental": rental}
    k = {"film": ["film_id"], "inventory": ["inventory_id"], "rental": ["rental_id"]}
    before = {r["rental_id"] for r in orphan_rentals_frame(rental, inventory, film).collect()}
    doomed = cascade_doomed(spark, frames, k, "film", F.col("length") < 15, PURGE_EDGES)
    kept = {n: remove_keys(df, doomed.get(n), k[n]) for n, df in frames.items()}
    after = {r["rental_id"] for r in orphan_rentals_frame(kept["rental"], kept["inventory"], kept["film"]).collect()}
    assert after <= before


@SETTINGS
@given(st.lists(st.tuples(keys, maybe, maybe), max_size=20, unique_by=lambda r: r[0]), st.integers(1, 20))
def test_relocation_changes_only_the_store(spark, copy_rows, store_id):
    inventory = spark.createDataFrame(copy_rows, "inventory_id bigint, film_id bigint, store_id bigint")
    moved = relocate_inventory(inventory, store_id)
    assert as_set(moved.drop("store_id")) == as_set(inventory.drop("store_id"))
    assert {r["store_id"] for r in moved.collect()} <= {store_id}


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=30, unique=True))
def test_uuid_rekeying_is_one_to_one_and_keeps_order(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").select("id", uuid_from_id("id").alias("u"))
    pairs = [(r["id"], r["u"]) for r in df.collect()]
    assert len({u for _, u in pairs}) == len(ids)
    assert [i for i, _ in sorted(pairs, key=lambda p: p[1])] == sorted(ids)
    assert all(int(u.replace("-", ""), 16) == i for i, u in pairs)
