"""Every query with a SQL statement of its result is compared with DuckDB on real tables.

The scale folder sf0.01 and the odd copy (nulls, repeated rows and repeated keys) are
both checked; results compare as multisets of rows.
"""

from __future__ import annotations

import pytest

from sql_results import assert_matches_sql
from reelshift.plans import basics, checks, derived, export, migrate, mutations, reports, search
from reelshift.streaming import rentals

CASES = {
    "project_rename": (basics.project_rename, basics.PROJECT_RENAME_SQL),
    "lookup_by_key": (basics.lookup_by_key, basics.LOOKUP_BY_KEY_SQL),
    "filter_range": (basics.filter_range, basics.FILTER_RANGE_SQL),
    "filter_not_null": (basics.filter_not_null, basics.FILTER_NOT_NULL_SQL),
    "join_inner": (basics.join_inner, basics.JOIN_INNER_SQL),
    "join_left": (basics.join_left, basics.JOIN_LEFT_SQL),
    "join_left_default": (basics.join_left_default, basics.JOIN_LEFT_DEFAULT_SQL),
    "join_lookup": (basics.join_lookup, basics.JOIN_LOOKUP_SQL),
    "join_semi": (basics.join_semi, basics.JOIN_SEMI_SQL),
    "join_anti": (basics.join_anti, basics.JOIN_ANTI_SQL),
    "agg_count": (basics.agg_count, basics.AGG_COUNT_SQL),
    "agg_count_distinct": (basics.agg_count_distinct, basics.AGG_COUNT_DISTINCT_SQL),
    "agg_sum": (basics.agg_sum, basics.AGG_SUM_SQL),
    "distinct_values": (basics.distinct_values, basics.DISTINCT_VALUES_SQL),
    "top_k": (basics.top_k_films_by_copies, basics.TOP_K_SQL),
    "rank_rows": (basics.rank_stores_by_copies, basics.RANK_ROWS_SQL),
    "rekey_uuid": (basics.rekey_uuid, basics.REKEY_UUID_SQL),
    "convert_types": (basics.convert_types, basics.CONVERT_TYPES_SQL),
    "full_name": (basics.full_names, basics.FULL_NAME_SQL),
    "status_label": (basics.status_labels, basics.STATUS_LABEL_SQL),
    "source_extract": (basics.source_extract, basics.SOURCE_EXTRACT_SQL),
    "keyed_load": (basics.keyed_load_rentals, basics.KEYED_LOAD_SQL),
    "table_scan": (basics.scan_migrated_inventory, basics.TABLE_SCAN_SQL),
    "staff_list": (reports.staff_list, reports.STAFF_LIST_SQL),
    "inventory_count": (reports.inventory_count, reports.INVENTORY_COUNT_SQL),
    "inventory_film_count": (reports.inventory_film_count, reports.INVENTORY_FILM_COUNT_SQL),
    "distinct_films_per_store": (reports.distinct_films_per_store, reports.DISTINCT_FILMS_PER_STORE_SQL),
    "top_actors": (reports.top_actors, reports.TOP_ACTORS_SQL),
    "top_actor_names": (reports.top_actor_names, reports.TOP_ACTOR_NAMES_SQL),
    "revenue_per_staff": (reports.revenue_per_staff, reports.REVENUE_PER_STAFF_SQL),
    "revenue_per_staff_name": (reports.revenue_per_staff_name, reports.REVENUE_PER_STAFF_NAME_SQL),
    "top_renters": (reports.top_renters, reports.TOP_RENTERS_SQL),
    "top_renters_source": (reports.top_renters_source, reports.TOP_RENTERS_SOURCE_SQL),
    "top_spenders": (reports.top_spenders, reports.TOP_SPENDERS_SQL),
    "top_spender_names": (reports.top_spender_names, reports.TOP_SPENDER_NAMES_SQL),
    "top_titles": (reports.top_titles, reports.TOP_TITLES_SQL),
    "top_categories": (reports.top_categories, reports.TOP_CATEGORIES_SQL),
    "top_titles_live": (reports.top_titles_live, reports.TOP_TITLES_LIVE_SQL),
    "top_categories_live": (reports.top_categories_live, reports.TOP_CATEGORIES_LIVE_SQL),
    "customer_list_preview": (reports.customer_list_preview, reports.CUSTOMER_LIST_PREVIEW_SQL),
    "customer_status_view": (reports.customer_status_view, reports.CUSTOMER_STATUS_VIEW_SQL),
    "revenue_per_store": (reports.revenue_per_store, reports.REVENUE_PER_STORE_SQL),
    "overdue_rentals": (reports.overdue_rentals, reports.OVERDUE_RENTALS_SQL),
    "build_customer_list": (derived.build_customer_list, derived.CUSTOMER_LIST_SQL),
    "build_title_rental_counts": (derived.build_title_rental_counts, derived.TITLE_COUNTS_SQL),
    "build_category_rental_counts": (derived.build_category_rental_counts, derived.CATEGORY_COUNTS_SQL),
    "refresh_derived_tables": (derived.refresh_derived_tables, derived.REFRESH_DERIVED_TABLES_SQL),
    "migrate_all": (migrate.migrate_all, migrate.MIGRATE_ALL_SQL),
    "migrate_restart": (migrate.migrate_restart, migrate.MIGRATE_ALL_SQL),
    "relocate_inventory": (mutations.relocate_all_inventory, mutations.RELOCATE_INVENTORY_SQL),
    "delete_where": (mutations.delete_where, mutations.DELETE_WHERE_SQL),
    "cascade_delete": (mutations.cascade_delete, mutations.CASCADE_DELETE_SQL),
    "cascade_delete_edges": (mutations.cascade_delete_edges, mutations.CASCADE_DELETE_EDGES_SQL),
    "short_film_purge": (mutations.short_film_purge, mutations.SHORT_FILM_PURGE_SQL),
    "read_back": (checks.read_back, checks.READ_BACK_SQL),
    "store_ids_before_after": (checks.store_ids_before_after, checks.STORE_IDS_BEFORE_AFTER_SQL),
    "residual_rows": (checks.residual_rows, checks.RESIDUAL_ROWS_SQL),
    "orphan_rentals": (checks.orphan_rentals, checks.ORPHAN_RENTALS_SQL),
    "key_check": (checks.key_check, checks.KEY_CHECK_SQL),
    "orphan_scan": (checks.orphan_scan, checks.ORPHAN_SCAN_SQL),
    "migration_reconcile": (checks.migration_reconcile, checks.MIGRATION_RECONCILE_SQL),
    "reconcile": (checks.reconcile_top_renters, checks.RECONCILE_SQL),
    "migrate_store": (migrate.migrate_store, migrate.MIGRATE_STORE_SQL),
    "underpaid_rentals": (reports.underpaid_rentals, reports.UNDERPAID_RENTALS_SQL),
    "overdue_rentals_as_of": (reports.overdue_rentals_as_of, reports.OVERDUE_AS_OF_SQL),
    "film_search_index": (search.film_search_index, search.FILM_SEARCH_INDEX_SQL),
    "format_export": (export.format_export, export.FORMAT_EXPORT_SQL),
    "keyed_load_stream": (rentals.keyed_load_stream, basics.KEYED_LOAD_SQL),
    "title_rental_counts_stream": (rentals.title_rental_counts_stream, derived.TITLE_COUNTS_SQL),
}
CASES.update({f"migrate_{t}": (getattr(migrate, f"migrate_{t}"), sql) for t, sql in migrate.MIGRATE_SQL.items()})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["store_id"]: r["film_count"] for r in reports.distinct_films_per_store(spark, sf001).collect()}
    approx = {r["store_id"]: r["film_count_estimate"] for r in reports.approx_distinct_films_per_store(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for store, n in exact.items():
        assert abs(approx[store] - n) <= 0.05 * n
