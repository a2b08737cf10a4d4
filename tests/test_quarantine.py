"""Rows with unusable keys, and the search index's odd entries, on small hand-written tables."""

from __future__ import annotations

import datetime as dt
import json

from frames import source
from reelshift.operators.keyed import apply_changes
from reelshift.plans import checks, search

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_quarantine_lists_each_different_row_once(spark):
    tables = source(
        spark,
        city=[
            {"city_id": 1, "city": "Ostby"}, {"city_id": 1, "city": "Ostby"},
            {"city_id": 2, "city": "Nord"}, {"city_id": 2, "city": None}, {"city_id": 2, "city": None},
            {"city_id": None, "city": "Lost"},
        ],
        film_actor=[{"actor_id": 4, "film_id": None}],
        rental=[{"rental_id": 9, "last_update": EARLY}, {"rental_id": 9, "last_update": LATE}],
        till_payment=[{"payment_id": 5, "store_id": 1}, {"payment_id": 5, "store_id": 2}],
    )
    found = checks.key_check_quarantine(spark, tables).collect()
    assert sorted((r.table_name, r.key_value, r.reason, r.copies) for r in found) == [
        ("city", "2", "conflicting_rows", 1),
        ("city", "2", "conflicting_rows", 2),
        ("city", "NULL", "null_key", 1),
        ("film_actor", "4,NULL", "null_key", 1),
        ("till_payment", "5", "conflicting_rows", 1),
        ("till_payment", "5", "conflicting_rows", 1),
    ]
    assert {json.loads(r.row_data)["city"] for r in found if r.table_name == "city"} == {"Nord", None, "Lost"}


def test_search_index_skips_malformed_entries_and_adds_up_positions(spark):
    films = [
        {"film_id": 1, "title": "RED SEA", "fulltext": "'red':1,4 'sea':2 'red':9 '':3 'x':1, y:2 'Red':7"},
        {"film_id": 2, "title": "QUIET", "fulltext": None},
    ]
    rows = search.film_search_index(spark, source(spark, film=films)).collect()
    assert {tuple(r) for r in rows} == {("red", 1, "RED SEA", 3), ("sea", 1, "RED SEA", 1), ("Red", 1, "RED SEA", 1)}


def test_small_change_set_leaves_the_target_unshuffled(spark, tmp_path):
    path = str(tmp_path / "target")
    spark.range(1000).selectExpr("id", "id AS v").write.parquet(path)
    changes = spark.createDataFrame([(3, None), (5000, 1)], "id long, v long")
    out = apply_changes(spark.read.parquet(path), changes, ["id"])
    assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
    rows = {r.id: r.v for r in out.collect()}
    assert len(rows) == 1001 and rows[3] is None and rows[5000] == 1 and rows[4] == 4
