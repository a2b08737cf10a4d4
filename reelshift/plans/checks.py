"""Integrity checks: key validation, orphans, residual rows, before/after and reconciliation.

Checks report; they never change the tables they look at (``key_check`` additionally
writes the rows it quarantines to tables of their own). Counting checks pre-aggregate
before they join: orphan references are counted per referenced value first, so a value
referenced by a large share of all rows (a house account) reaches the join as one row.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.operators.compare import one_sided_counts, one_sided_rows
from reelshift.operators.delete import matches
from reelshift.plans.common import LATEST, keyed, latest_rentals
from reelshift.plans.migrate import MIGRATE_SQL, MIGRATION_ORDER, TARGETS, converted, migrate_all, migrate_table
from reelshift.plans.mutations import relocate_inventory, store_ids
from reelshift.plans.reports import top_renters, top_renters_source
from reelshift.schema import EDGES, SOURCES, Edge
from reelshift.session import fresh_folder
from reelshift.sources.store import TableStore, run_concurrently, write_scratch
from reelshift.sources.tables import Source, Tables, tables

# -- write confirmations ------------------------------------------------------------------

READ_BACK_SQL = f"SELECT payment_id, CAST(amount AS FLOAT) AS amount FROM {LATEST['payment']}"


def read_back(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Write the migrated payment table, then read payment_id and amount back from storage."""
    store = store or TableStore.fresh(spark, "read-back")
    migrate_table(spark, source, "payment", store)
    return store.read("payment").select("payment_id", "amount")


STORE_IDS_BEFORE_AFTER_SQL = """
SELECT DISTINCT 'before' AS phase, store_id FROM inventory
UNION ALL SELECT 'after', 3 WHERE EXISTS (SELECT 1 FROM inventory)
"""


def store_ids_before_after(
    spark: SparkSession, source: Source, store_id: int = 3, store: TableStore | None = None
) -> DataFrame:
    """Distinct inventory store ids before and after moving every copy to ``store_id``."""
    store = store or TableStore.fresh(spark, "before-after")
    before = migrate_table(spark, source, "inventory", store)
    after = store.write("inventory", relocate_inventory(before, store_id), ["inventory_id"])
    return store_ids(before, "before").unionByName(store_ids(after, "after"))


# -- residuals and orphans ----------------------------------------------------------------

RESIDUAL_ROWS_SQL = f"SELECT film_id, length FROM {LATEST['film']} WHERE length < 60"


def residual_rows(spark: SparkSession, source: Source, bound: int = 60) -> DataFrame:
    """Films that still match the delete rule (length < ``bound``); empty after a purge."""
    films = keyed(tables(spark, source), "film", ["length"])
    return films.filter(matches(F.col("length") < bound)).select("film_id", "length")


def orphan_copies(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Copies whose non-NULL film_id names no film."""
    named = inventory.filter(F.col("film_id").isNotNull())
    return named.join(film.select("film_id"), "film_id", "left_anti").select("inventory_id")


def orphan_rentals_frame(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals whose copy is absent, or whose copy's film is NULL or absent."""
    sound_copies = inventory.select("inventory_id", "film_id").join(film.select("film_id"), "film_id", "left_semi")
    return rental.select("rental_id", "inventory_id").join(
        sound_copies.select("inventory_id"), "inventory_id", "left_anti"
    ).select("rental_id")


ORPHAN_RENTALS_SQL = f"""
SELECT r.rental_id FROM {LATEST['rental']} r
WHERE NOT EXISTS (SELECT 1 FROM {LATEST['inventory']} i JOIN {LATEST['film']} f USING (film_id)
                  WHERE i.inventory_id = r.inventory_id)
"""


def orphan_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Rentals (newest version each) whose copy, or that copy's film, does not exist."""
    src = tables(spark, source)
    return orphan_rentals_frame(
        latest_rentals(src, ["inventory_id"]), keyed(src, "inventory", ["film_id"]), keyed(src, "film", [])
    )


# -- key validation -----------------------------------------------------------------------


def _rows_by_key(src: Tables, name: str, scratch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows per key, different rows of repeated keys, different rows with a NULL in the key).

    Rows are first counted per key, which shuffles key columns only. Whole rows are
    compared just for the keys that occur more than once and for those with a NULL;
    ``_copies`` says how often each occurs.
    """
    df, key = src[name], list(SOURCES[name].key)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    count = F.count(F.lit(1))
    per_key = df.filter(~null_key).groupBy(*key).agg(count.alias("_rows"))
    per_key = write_scratch(src.spark, per_key, f"{scratch}/{name}-keys")
    repeated = per_key.filter(F.col("_rows") > 1).select(*key)
    variants = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(count.alias("_copies"))
    variants = write_scratch(src.spark, variants, f"{scratch}/{name}-variants")
    return per_key, variants, df.filter(null_key).groupBy(*df.columns).agg(count.alias("_copies"))


def _conflicting(name: str, variants: DataFrame) -> DataFrame:
    """The rows of keys with two or more different rows; none in rental, where the newest version counts."""
    key = list(SOURCES[name].key)
    if name == "rental":
        return variants.limit(0)
    clashes = variants.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*key)
    return variants.join(clashes, key, "left_semi")


def _key_stats(src: Tables, name: str, scratch: str) -> tuple[DataFrame, DataFrame]:
    """(counts rows, quarantined rows) for one source table."""
    key = list(SOURCES[name].key)
    per_key, variants, unnamed = _rows_by_key(src, name, scratch)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    keys = per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        total("_rows").alias("rows"),
        total(F.when(F.col("_rows") > 1, F.col("_rows"))).alias("compared"),
    )
    nulls = unnamed.agg(total("_copies").alias("rows"), F.count(F.lit(1)).alias("different"))
    clashes = variants.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions")).agg(
        F.count(F.when(F.col("_versions") > 1, True)).alias("conflict_keys"), total("_versions").alias("different")
    )
    metrics = [
        (keys, {"rows": F.col("rows"), "distinct_keys": F.col("distinct_keys"), "repeated_rows": F.col("compared")}),
        (nulls, {"rows": F.col("rows"), "null_key_rows": F.col("rows"), "repeated_rows": F.col("rows") - F.col("different")}),
        (clashes, {"conflict_keys": F.col("conflict_keys"), "repeated_rows": -F.col("different")}),
    ]
    row = reduce(
        DataFrame.unionByName,
        [
            frame.select(F.lit(name).alias("table_name"), *[values.get(m, F.lit(0)).cast("bigint").alias(m) for m in KEY_CHECK_METRICS])
            for frame, values in metrics
        ],
    )
    return row, unnamed.unionByName(_conflicting(name, variants)).drop("_copies")


KEY_CHECK_METRICS = ["rows", "distinct_keys", "null_key_rows", "repeated_rows", "conflict_keys"]


def key_check(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Validate the primary key of every table of the migration before loading.

    Per table: input rows, distinct non-NULL keys, rows with a NULL key, exact repeats
    (rows minus distinct rows) and keys carrying two or more different rows. Rows with a
    NULL key, and every row of a conflicting key outside rental (where the newest version
    resolves the conflict), are written to ``<table>_quarantine`` tables, all as one unit.
    """
    store = store or TableStore.fresh(spark, "key-check")
    src = tables(spark, source)
    names = [n for n in SOURCES if src.has(n) and not SOURCES[n].optional]
    scratch = f"{store.root}/_work/keys-{uuid.uuid4().hex}"
    stats = run_concurrently(spark, {n: (lambda n=n: _key_stats(src, n, scratch)) for n in names})
    store.write_together({f"{n}_quarantine": (stats[n][1], []) for n in names})
    parts = reduce(DataFrame.unionByName, [stats[n][0] for n in names])
    return parts.groupBy("table_name").agg(*[F.sum(m).alias(m) for m in KEY_CHECK_METRICS])


KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name,
  (SELECT count(*) FROM {n}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {', '.join(SOURCES[n].key)} FROM {n}
                         WHERE {' AND '.join(k + ' IS NOT NULL' for k in SOURCES[n].key)})) AS distinct_keys,
  (SELECT count(*) FROM {n} WHERE {' OR '.join(k + ' IS NULL' for k in SOURCES[n].key)}) AS null_key_rows,
  (SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {', '.join(SOURCES[n].key)} FROM (SELECT DISTINCT * FROM {n})
                         WHERE {' AND '.join(k + ' IS NOT NULL' for k in SOURCES[n].key)}
                         GROUP BY {', '.join(SOURCES[n].key)} HAVING count(*) > 1)) AS conflict_keys"""
    for n in SOURCES
    if not SOURCES[n].optional
)


def key_check_quarantine(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Set aside every row whose key is unusable, of all tables the source has, for repair.

    Returns and writes one row per different quarantined row: its table, key, reason
    (``null_key`` or ``conflicting_rows``), how often it occurs, and its content as JSON.
    """
    store = store or TableStore.fresh(spark, "quarantine")
    src = tables(spark, source)
    scratch = f"{store.root}/_work/quarantine-{uuid.uuid4().hex}"

    def rows(name: str) -> DataFrame:
        _, variants, unnamed = _rows_by_key(src, name, scratch)
        key_value = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in SOURCES[name].key])
        content = F.to_json(F.struct(*src[name].columns), {"ignoreNullFields": "false"})
        found = [(unnamed, "null_key"), (_conflicting(name, variants), "conflicting_rows")]
        return reduce(
            DataFrame.unionByName,
            [
                df.select(
                    F.lit(name).alias("table_name"), key_value.alias("key_value"), F.lit(reason).alias("reason"),
                    F.col("_copies").alias("copies"), content.alias("row_data"),
                )
                for df, reason in found
            ],
        )

    parts = run_concurrently(spark, {n: (lambda n=n: rows(n)) for n in SOURCES if src.has(n)})
    return store.write("quarantined_rows", reduce(DataFrame.unionByName, parts.values()), [])


# -- orphan scan --------------------------------------------------------------------------


def _edge_counts(child: DataFrame, parent: DataFrame, e: Edge) -> DataFrame:
    per_ref = child.groupBy(e.column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(e.parent_key).alias(e.column), F.lit(True).alias("_found"))
    flagged = per_ref.join(parents, e.column, "left")
    ref = F.col(e.column)
    return flagged.agg(
        F.coalesce(F.sum(F.when(ref.isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(ref.isNotNull() & F.col("_found").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_rows"),
        F.coalesce(F.sum(F.when(ref.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
    ).select(F.lit(e.child_label).alias("child"), F.lit(e.parent_label).alias("parent"), "*")


def orphan_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Per parent-child edge: child keys with a reference, those naming no parent, and NULL references.

    Rental and payment, which hold several rows per key, are collapsed once with all of
    their reference columns and written as narrow tables, which every edge then reads.
    Child rows are counted per referenced value before meeting the parent keys.
    """
    src = tables(spark, source)
    edges = [e for e in EDGES if src.has(e.child) and src.has(e.parent)]
    refs: dict[str, list[str]] = {}
    for e in edges:
        refs.setdefault(e.parent, [])
        refs.setdefault(e.child, []).append(e.column)
    once = {n: keyed(src, n, columns) for n, columns in refs.items()}
    scratch = fresh_folder(spark, "orphan-scan")
    repeated = [n for n in once if not SOURCES[n].unique]
    once |= run_concurrently(spark, {n: (lambda n=n: write_scratch(spark, once[n], f"{scratch}/{n}")) for n in repeated})
    return reduce(DataFrame.unionByName, [_edge_counts(once[e.child], once[e.parent], e) for e in edges])


def _orphan_scan_sql() -> str:
    parts = []
    for e in EDGES:
        child = LATEST.get(e.child, e.child)
        parts.append(
            f"""SELECT '{e.child_label}' AS child, '{e.parent_label}' AS parent,
  count(*) FILTER (WHERE c.{e.column} IS NOT NULL) AS child_rows,
  count(*) FILTER (WHERE c.{e.column} IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM {e.parent} p WHERE p.{e.parent_key} = c.{e.column})) AS orphan_rows,
  count(*) FILTER (WHERE c.{e.column} IS NULL) AS null_refs
FROM {child} c"""
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_SCAN_SQL = _orphan_scan_sql()


# -- reconciliation -----------------------------------------------------------------------


def reconcile(source_side: DataFrame, target_side: DataFrame) -> DataFrame:
    """Rows on one side only, with multiplicity, tagged source_only or target_only."""
    return one_sided_rows(source_side, target_side)


def reconcile_top_renters(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the source twin of report 4e with the migrated report; they differ only by the NULL group."""
    return reconcile(top_renters_source(spark, source), top_renters(spark, source))


RECONCILE_SQL = f"""
WITH t AS (SELECT customer_id, count(*) AS rental_count FROM {LATEST['rental']}
           GROUP BY customer_id ORDER BY rental_count DESC, customer_id NULLS LAST LIMIT 10),
     s AS (SELECT customer_id, count(customer_id) AS rental_count FROM {LATEST['rental']}
           GROUP BY customer_id ORDER BY rental_count DESC, customer_id NULLS LAST LIMIT 10)
(SELECT 'source_only' AS side, * FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM t))
UNION ALL
(SELECT 'target_only' AS side, * FROM (SELECT * FROM t EXCEPT ALL SELECT * FROM s))
"""


def migration_reconcile(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Compare every migrated target with its converted source; count rows on one side only.

    Without ``store`` a fresh migration is run first, so all differences are 0; on a store
    changed since (say after a purge) the changed rows show up. Neither side is modified.
    """
    src = tables(spark, source)
    if store is None:
        store = TableStore.fresh(spark, "reconcile")
        migrate_all(spark, source, store)
    parts = []
    for name in MIGRATION_ORDER:
        t = TARGETS[name]
        if not src.has(t.source):
            continue
        source_side = converted(src, name)
        # A target the store has lost counts as empty: all its rows are missing.
        target_side = store.read(name).select(*source_side.columns) if store.has(name) else source_side.limit(0)
        parts.append(one_sided_counts(source_side, target_side).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Right after a migration into empty targets both sides hold the same rows.
MIGRATION_RECONCILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS target_rows,"
    f" 0 AS source_only, 0 AS target_only FROM ({sql})"
    for name, sql in MIGRATE_SQL.items()
)
