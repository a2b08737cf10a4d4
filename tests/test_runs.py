"""The composite jobs: the report suite equals the single reports, the end-to-end run reports every step."""

from __future__ import annotations

import json

from reelshift.plans import reports, runs
from reelshift.sources.tables import tables

SINGLE = {
    "4a inventory_count": reports.inventory_count,
    "4b distinct_films_per_store": reports.distinct_films_per_store,
    "4c top_actors": reports.top_actors,
    "4d revenue_per_staff": reports.revenue_per_staff,
    "4e top_renters": reports.top_renters,
    "4f top_spenders": reports.top_spenders,
    "4g top_titles": reports.top_titles,
    "4h top_categories": reports.top_categories,
    "4i customer_list_preview": reports.customer_list_preview,
}


def _canon(rows):
    return sorted(json.dumps(r, sort_keys=True, default=str) for r in rows)


def test_suite_equals_single_reports(spark, odd):
    got: dict[str, list] = {}
    for r in runs.rental_report_suite(spark, odd).collect():
        got.setdefault(r["step"], []).append(json.loads(r["detail"]))
    assert set(got) == set(SINGLE)
    for step, job in SINGLE.items():
        assert _canon(got[step]) == _canon(r.asDict() for r in job(spark, odd).collect()), step


def test_end_to_end_run_hides_passwords(spark, sf0001):
    # Made-up dummy passwords and ids for the test.
    changes = spark.createDataFrame([(1, "dummy-secret-1"), (2, "dummy-secret-2")], "staff_id bigint, password string")
    country = tables(spark, sf0001)["country"].orderBy("country_id").first()["country"]
    opening = dict(country=country, city_id=5001, city="Newtown", address_id=90001, address="1 Harbour Road",
                   store_id=11, manager_staff_id=1)
    out = runs.end_to_end_run(spark, sf0001, password_changes=changes, opening=opening).collect()
    steps = {r["step"] for r in out}
    assert {"migrate", "5a staff_password_reset", "5b store_opening", "6 short_film_purge"} <= steps
    assert not any("dummy-secret" in r["detail"] for r in out)
    resets = [json.loads(r["detail"]) for r in out if r["step"] == "5a staff_password_reset"]
    assert sorted((d["staff_id"], d["reset"]) for d in resets) == [(1, True), (2, True)]
    purge = {json.loads(r["detail"])["table_name"]: json.loads(r["detail"]) for r in out if r["step"] == "6 short_film_purge"}
    assert purge["film"]["residual_rows"] == 0


def test_command_line_writes_the_job_result(spark, sf0001, tmp_path):
    from reelshift.__main__ import main
    from reelshift.plans import checks

    out = str(tmp_path / "orphans")
    assert main(["orphan-scan", "--source", sf0001, "--output", out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, checks.orphan_scan(spark, sf0001).collect()))
