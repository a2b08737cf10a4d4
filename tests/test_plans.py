"""Physical plans: filters and projections reach the scan, no Python UDF, no cartesian product."""

from __future__ import annotations

import pytest

from reelshift.plans import basics, checks, derived, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    basics.join_inner,
    basics.join_lookup,
    basics.agg_count,
    reports.top_spenders,
    reports.top_spender_names,
    reports.top_actors,
    reports.top_titles_live,
    reports.top_categories_live,
    reports.customer_status_view,
    checks.orphan_scan,
    checks.orphan_rentals,
    checks.reconcile_top_renters,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_product(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)
    assert not any(n in text for n in PRODUCT_NODES)


def test_key_lookup_is_pushed_into_the_scan(spark, sf001):
    df = basics.lookup_by_key(spark, sf001, actor_id=3)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(actor_id), EqualTo(actor_id,3)]" in text


def test_range_filter_is_pushed_and_columns_pruned(spark, sf001):
    text = plan(basics.filter_range(spark, sf001))
    assert "LessThan(length,60)" in text
    assert "ReadSchema: struct<film_id:bigint,title:string,length:int>" in text


def test_title_counts_read_only_the_columns_they_need(spark, sf001):
    from reelshift.sources.tables import tables

    text = plan(derived.title_rental_counts_frame(tables(spark, sf001)))
    assert "ReadSchema: struct<rental_id:bigint,inventory_id:bigint,last_update:timestamp>" in text
    assert "description" not in text


def test_top_k_is_a_bounded_sort(spark, sf001):
    text = plan(reports.top_renters(spark, sf001))
    assert "TakeOrderedAndProject" in text


SKEWED_GROUPINGS = [
    (reports.top_renters, "partial_count"),
    (reports.top_spenders, "partial_sum"),
    (basics.agg_count, "partial_count"),
    (checks.orphan_scan, "partial_count"),
    (reports.top_titles_live, "partial_count"),
]


@pytest.mark.parametrize("job,partial", SKEWED_GROUPINGS, ids=lambda x: getattr(x, "__name__", str(x)))
def test_hot_keys_are_pre_aggregated_before_the_shuffle(spark, sf001, job, partial):
    # A customer holding a large share of all rentals reaches its reducer as partial results.
    assert partial in plan(job(spark, sf001))


def test_rental_versions_collapse_without_a_sort(spark, sf001):
    from reelshift.plans.common import latest_rentals
    from reelshift.sources.tables import tables

    text = plan(latest_rentals(tables(spark, sf001), ["customer_id"]))
    assert "partial_max_by" in text
    assert "Window" not in text
