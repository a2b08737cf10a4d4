"""The further jobs against SQL on the test tables, and against brute force on small made-up ones."""

from __future__ import annotations

import random

import pytest
from frames import source, ts
from sql_results import assert_matches_sql, oracle_rows

from reelshift.operators.groups import linked_groups
from reelshift.plans import customers, matching, migrate, network, reports, revenue, stock
from reelshift.sources.store import TableStore

CASES = {
    "copies_out_over_time": (stock.copies_out_over_time, stock.COPIES_OUT_SQL),
    "relocate_by_demand": (stock.relocate_by_demand, stock.RELOCATE_BY_DEMAND_SQL),
    "match_unlinked_payments": (matching.match_unlinked_payments, matching.MATCH_PAYMENTS_SQL),
    "build_rentals_by_customer": (customers.build_rentals_by_customer, customers.RENTALS_BY_CUSTOMER_SQL),
    "films_rented_together": (customers.films_rented_together, customers.FILMS_TOGETHER_SQL),
    "actor_distance": (network.actor_distance, network.ACTOR_DISTANCE_SQL),
    "revenue_by_region": (revenue.revenue_by_region, revenue.REVENUE_BY_REGION_SQL),
    "post_till_payments": (revenue.post_till_payments, revenue.POST_TILL_PAYMENTS_SQL),
    "likely_same_patrons": (matching.likely_same_patrons, matching.SAME_PATRONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder, request):
    folder = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), folder, sql)


def test_groups_match_union_find(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(30)] + [(draw.randrange(40, 90), draw.randrange(40, 90)) for _ in range(35)] + [(99, i) for i in range(91, 99)]
    root = list(range(100))
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = linked_groups(spark.createDataFrame([*links, (5, 5), (1, 0)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, root[n]) for n in linked)


def test_close_names_are_all_found(spark):
    draw = random.Random(4)
    names = {"", "a", "ab", "é😀", "anna"}
    for _ in range(60):
        name = list(draw.choice(sorted(names)) or "maria")
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(name) + 1)
            name[at : at + draw.randrange(2)] = draw.choice(["", "a", "b", "né"])
        names.add("".join(name)[:14])

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    ordered = sorted(names)
    expected = {(i, j) for i, a in enumerate(ordered) for j, b in enumerate(ordered) if i < j and distance(a, b) <= 2}
    found = matching.close_names(spark.createDataFrame([("block", n, i) for i, n in enumerate(ordered)], "block string, name string, id long"))
    assert {(min(r), max(r)) for r in found.collect()} == expected


def test_payments_take_the_latest_rental_before_them(spark):
    rentals = [
        {"rental_id": 1, "customer_id": 7, "rental_date": ts(0)},
        {"rental_id": 2, "customer_id": 7, "rental_date": ts(60 * 24 * 40)},
        {"rental_id": 3, "customer_id": 7, "rental_date": ts(60 * 24 * 40)},
        {"rental_id": 4, "customer_id": None, "rental_date": ts(0)},
    ]
    at = {1: -5, 2: 0, 3: 60 * 24 * 39, 4: 60 * 24 * 40, 5: 60 * 24 * 90}
    payments = [{"payment_id": i, "customer_id": 7, "amount": 1, "payment_date": ts(t)} for i, t in at.items()]
    payments += [{"payment_id": 8, "customer_id": None, "amount": 1, "payment_date": ts(9)}, {"payment_id": 9, "rental_id": 77, "customer_id": 7, "amount": 1, "payment_date": ts(9)}]
    rows = matching.match_unlinked_payments(spark, source(spark, rental=rentals, payment=payments)).collect()
    assert {r.payment_id: r.rental_id for r in rows} == {1: None, 2: 1, 3: 1, 4: 3, 5: 3, 8: None}


def test_a_moment_is_the_same_in_every_time_zone(spark, sf0001):
    expected = sorted(r.rental_id for r in reports.overdue_rentals_as_of(spark, sf0001).collect())
    hours = stock.copies_out_over_time(spark, sf0001).filter("copies_out > 0").count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(r.rental_id for r in reports.overdue_rentals_as_of(spark, sf0001).collect()) == expected
        assert stock.copies_out_over_time(spark, sf0001).filter("copies_out > 0").count() == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_customers_of_every_period_within_five_percent(spark, sf001):
    exact = {r[:2]: r[2] for r in oracle_rows(sf001, customers.CUSTOMERS_BY_PERIOD_SQL)}
    rows = customers.customers_in_any_period(spark, sf001).collect()
    assert {(r.first_month, r.last_month) for r in rows} == set(exact) and len(rows) == len(exact)
    assert all(abs(r.customers_estimate - exact[r.first_month, r.last_month]) <= 0.05 * exact[r.first_month, r.last_month] for r in rows)


def test_a_month_without_known_customers_counts_none(spark):
    rows = customers.customers_in_any_period(spark, source(spark, rental=[{"rental_id": 1, "rental_date": ts(0)}])).collect()
    assert [r.customers_estimate for r in rows] == [0.0]


def test_nothing_paid_still_has_a_total(spark):
    rows = revenue.revenue_by_region(spark, source(spark)).collect()
    assert [(r.level, r.payments, r.revenue) for r in rows] == [("total", 0, 0)]


def test_posting_till_payments_twice_changes_nothing(spark, sf0001):
    store = TableStore.fresh(spark, "test-tills")
    first = revenue.post_till_payments(spark, sf0001, store).collect()
    rows = lambda name: sorted(map(repr, store.read(name).collect()))
    payments, rejected = rows("payment"), rows("rejected_till_payment")
    posted = sum(r.posted_lines for r in first)
    assert len(rejected) == sum(r.rejected_lines for r in first) > 0 and posted > 0
    assert len(payments) <= migrate.migrate_payment(spark, sf0001).count() + posted
    assert sorted(revenue.post_till_payments(spark, sf0001, store).collect()) == sorted(first)
    assert rows("payment") == payments and rows("rejected_till_payment") == rejected
