"""Migration of the source tables into typed, keyed target tables.

Each target is defined by one spec: its source table, key, target DDL and the converted
columns. A migration is extract -> project -> collapse to one row per key -> convert ->
keyed write; all of it is one Spark job per target, with a single shuffle on the key.

``migrate_all`` runs every spec and builds the derived tables, as one repeatable job:

- ``mode="upsert"`` (default) overwrites keys present in the source and keeps target rows
  whose key the source lacks, the behaviour of a keyed store where every insert is an
  upsert; ``mode="replace"`` rebuilds every target from nothing;
- with a ``run_id``, each finished target is recorded in the store's manifest, so running
  the same ``run_id`` again after a stop skips what is done and redoes the rest; a target
  whose write was interrupted was never published and is simply written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.columns import to_float32, to_millis, uuid_from_id
from reelshift.operators.keyed import overwrite_keys
from reelshift.plans.common import LATEST, keyed
from reelshift.plans.derived import CATEGORY_COUNTS_SQL, CUSTOMER_LIST_SQL, DERIVED, TITLE_COUNTS_SQL, derived_builders
from reelshift.schema import SOURCES
from reelshift.sources.store import TableStore, run_concurrently
from reelshift.sources.tables import Source, Tables, parse_columns, tables


@dataclass(frozen=True)
class Target:
    name: str
    source: str
    key: tuple[str, ...]
    ddl: str
    columns: Callable[[], list[Column]]

    @property
    def source_columns(self) -> list[str]:
        """Source columns the conversion reads: the target's columns carry the same names."""
        return [c for c, _ in parse_columns(self.ddl)]


def _plain(*names: str) -> Callable[[], list[Column]]:
    return lambda: [F.col(n) for n in names]


TARGETS: dict[str, Target] = {
    t.name: t
    for t in [
        Target(
            "film",
            "film",
            ("film_id",),
            "film_id bigint, title string, description string, release_year int, language_id bigint,"
            " rental_duration int, rental_rate float, length int, replacement_cost float, rating string,"
            " last_update timestamp, special_features array<string>, fulltext string",
            lambda: [
                F.col("film_id"),
                F.col("title"),
                F.col("description"),
                F.col("release_year"),
                F.col("language_id"),
                F.col("rental_duration"),
                to_float32("rental_rate").alias("rental_rate"),
                F.col("length"),
                to_float32("replacement_cost").alias("replacement_cost"),
                F.col("rating"),
                to_millis("last_update").alias("last_update"),
                F.col("special_features"),
                F.col("fulltext"),
            ],
        ),
        Target(
            "inventory",
            "inventory",
            ("inventory_id",),
            "inventory_id bigint, store_id bigint, film_id bigint",
            _plain("inventory_id", "store_id", "film_id"),
        ),
        Target(
            "rental",
            "rental",
            ("rental_id",),
            "rental_id bigint, inventory_id bigint, customer_id bigint, staff_id bigint",
            _plain("rental_id", "inventory_id", "customer_id", "staff_id"),
        ),
        Target(
            "film_actor",
            "film_actor",
            ("actor_id", "film_id"),
            "actor_id string, film_id string",
            lambda: [uuid_from_id("actor_id").alias("actor_id"), uuid_from_id("film_id").alias("film_id")],
        ),
        Target(
            "actor",
            "actor",
            ("actor_id",),
            "actor_id string, first_name string, last_name string, last_update timestamp",
            lambda: [
                uuid_from_id("actor_id").alias("actor_id"),
                F.col("first_name"),
                F.col("last_name"),
                to_millis("last_update").alias("last_update"),
            ],
        ),
        Target(
            "staff",
            "staff",
            ("staff_id",),
            "staff_id bigint, first_name string, last_name string, store_id bigint, username string, password string",
            _plain("staff_id", "first_name", "last_name", "store_id", "username", "password"),
        ),
        Target(
            "payment",
            "payment",
            ("payment_id",),
            "payment_id bigint, customer_id bigint, staff_id bigint, amount float",
            lambda: [F.col("payment_id"), F.col("customer_id"), F.col("staff_id"), to_float32("amount").alias("amount")],
        ),
        Target(
            "customer",
            "patron",
            ("customer_id",),
            "customer_id bigint, store_id bigint, first_name string, last_name string, address_id bigint,"
            " activebool boolean",
            _plain("customer_id", "store_id", "first_name", "last_name", "address_id", "activebool"),
        ),
        Target(
            "city",
            "city",
            ("city_id",),
            "city_id bigint, city string, country_id bigint",
            _plain("city_id", "city", "country_id"),
        ),
        Target(
            "country",
            "country",
            ("country_id",),
            "country_id bigint, country string",
            _plain("country_id", "country"),
        ),
        Target(
            "address",
            "address",
            ("address_id",),
            "address_id bigint, address string, district string, city_id bigint, postal_code string",
            _plain("address_id", "address", "district", "city_id", "postal_code"),
        ),
        Target(
            "store",
            "store",
            ("store_id",),
            "store_id bigint, manager_staff_id bigint, address_id bigint",
            _plain("store_id", "manager_staff_id", "address_id"),
        ),
    ]
}

# The tables a full migration writes. The store table, which some extracts lack, has a migration of its own.
MIGRATION_ORDER = [
    "film",
    "inventory",
    "rental",
    "film_actor",
    "actor",
    "staff",
    "payment",
    "customer",
    "city",
    "country",
    "address",
]


def converted(src: Tables, target: str) -> DataFrame:
    """A source table in target form: one row per source key, columns converted."""
    t = TARGETS[target]
    spec = SOURCES[t.source]
    reads = [c for c in t.source_columns if c not in spec.key]
    return keyed(src, t.source, reads, strict=True).select(*t.columns())


def migrate_table(spark: SparkSession, source: Source, target: str, store: TableStore | None = None) -> DataFrame:
    """Migrate one table into ``store`` (a fresh one if not given); returns the stored target."""
    store = store or TableStore.fresh(spark, f"migrate-{target}")
    t = TARGETS[target]
    return store.write(t.name, converted(tables(spark, source, strict=True), target), t.key)


def create_tables(store: TableStore, names: Iterable[str] | None = None) -> list[str]:
    """Create the typed, keyed target tables that do not exist yet; existing data is kept.

    Returns the tables that were created now.
    """
    specs = {}
    for name in names or [*TARGETS, *DERIVED]:
        specs[name] = (TARGETS[name].ddl, TARGETS[name].key) if name in TARGETS else DERIVED[name]
    return store.create_many(specs)


def create_target_tables(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Create every target table; returns (table_name, key_columns, columns, row_count) of each.

    Tables that ``store`` already holds keep their rows. Nothing is read from ``source``.
    """
    store = store or TableStore.fresh(spark, "create-tables")
    create_tables(store)
    names = [*TARGETS, *DERIVED]
    rows = [(n, store.key(n), [f"{f.name} {f.dataType.simpleString()}" for f in store.read(n).schema]) for n in names]
    specs = spark.createDataFrame(rows, "table_name string, key_columns array<string>, columns array<string>")
    return specs.join(row_counts(store, names), "table_name")


def row_counts(store: TableStore, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) for the named tables, in one job over the stored snapshots."""
    if not names:
        return store.spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def migrate_all(
    spark: SparkSession,
    source: Source,
    store: TableStore | None = None,
    mode: str = "upsert",
    run_id: str | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Migrate every source table and build the derived tables; returns (table_name, row_count).

    The store table is created empty and not reported, nor are targets that this run has
    yet to write. ``only`` limits the run to some targets, which is how a run is split into stages.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError("mode is 'upsert' or 'replace'")
    store = store or TableStore.fresh(spark, "migration")
    src = tables(spark, source, strict=True)
    run_id = run_id or uuid.uuid4().hex
    create_tables(store)
    done = set(store.completed(run_id))
    wanted = set(only) if only is not None else None
    written: list[str] = []
    jobs: dict[str, tuple] = {}
    for name in MIGRATION_ORDER:
        t = TARGETS[name]
        if not src.has(t.source):
            continue
        written.append(name)
        jobs[name] = (lambda name=name: converted(src, name), list(t.key))
    pending_derived = [n for n in DERIVED if n not in done and (wanted is None or n in wanted)]
    builders = derived_builders(spark, src, store) if pending_derived else {}
    for name, (_, key) in DERIVED.items():
        written.append(name)
        jobs[name] = (lambda name=name: builders[name](), list(key))

    def load(name: str, build, key: list[str]) -> None:
        rows = build()
        if mode == "upsert" and not store.is_empty_table(name):
            rows = overwrite_keys(store.read(name), rows, key)
        store.publish({name: store.stage(name, rows, key)}, run=(run_id, [name]))

    todo = {
        name: (lambda name=name, job=job: load(name, *job))
        for name, job in jobs.items()
        if name not in done and (wanted is None or name in wanted)
    }
    run_concurrently(spark, todo)
    finished = store.completed(run_id)
    return row_counts(store, [name for name in written if name in finished])


def migrate_restart(
    spark: SparkSession, source: Source, store: TableStore | None = None, run_id: str = "migration"
) -> DataFrame:
    """Run, or resume, the migration ``run_id`` on empty targets; returns what ``migrate_all`` returns.

    Targets this run already completed are skipped; any other target is written again
    from the source, so a stop in the middle of a write loses nothing and doubles nothing.
    Restarting a finished run changes nothing and returns the same counts.
    """
    return migrate_all(spark, source, store, mode="replace", run_id=run_id)


def _one(target: str):
    def run(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
        return migrate_table(spark, source, target, store)

    run.__name__ = f"migrate_{target}"
    run.__doc__ = f"Migrate source table {TARGETS[target].source!r} into the keyed {target!r} target."
    return run


migrate_film = _one("film")
migrate_inventory = _one("inventory")
migrate_rental = _one("rental")
migrate_film_actor = _one("film_actor")
migrate_actor = _one("actor")
migrate_staff = _one("staff")
migrate_payment = _one("payment")
migrate_customer = _one("customer")
migrate_city = _one("city")
migrate_country = _one("country")
migrate_address = _one("address")
migrate_store = _one("store")


def uuid_sql(column: str) -> str:
    """The UUID text of an integer id column, in DuckDB SQL."""
    h = f"lpad(lower(hex({column})), 32, '0')"
    return " || '-' || ".join(f"substr({h}, {a}, {b})" for a, b in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)])


MIGRATE_SQL = {
    "film": f"""SELECT film_id, title, description, release_year, language_id, rental_duration,
  CAST(rental_rate AS FLOAT) AS rental_rate, length, CAST(replacement_cost AS FLOAT) AS replacement_cost, rating,
  date_trunc('millisecond', last_update) AS last_update, special_features, fulltext FROM {LATEST['film']}""",
    "inventory": f"SELECT inventory_id, store_id, film_id FROM {LATEST['inventory']}",
    "rental": f"SELECT rental_id, inventory_id, customer_id, staff_id FROM {LATEST['rental']}",
    "film_actor": f"SELECT {uuid_sql('actor_id')} AS actor_id, {uuid_sql('film_id')} AS film_id FROM {LATEST['film_actor']}",
    "actor": f"""SELECT {uuid_sql('actor_id')} AS actor_id, first_name, last_name,
  date_trunc('millisecond', last_update) AS last_update FROM {LATEST['actor']}""",
    "staff": f"SELECT staff_id, first_name, last_name, store_id, username, password FROM {LATEST['staff']}",
    "payment": f"SELECT payment_id, customer_id, staff_id, CAST(amount AS FLOAT) AS amount FROM {LATEST['payment']}",
    "customer": f"SELECT customer_id, store_id, first_name, last_name, address_id, activebool FROM {LATEST['patron']}",
    "city": f"SELECT city_id, city, country_id FROM {LATEST['city']}",
    "country": f"SELECT country_id, country FROM {LATEST['country']}",
    "address": f"SELECT address_id, address, district, city_id, postal_code FROM {LATEST['address']}",
}

MIGRATE_STORE_SQL = """
SELECT store_id, manager_staff_id, address_id FROM store
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY last_update DESC, manager_staff_id DESC, address_id DESC) = 1
"""

DERIVED_SQL = {
    "customer_list": CUSTOMER_LIST_SQL,
    "film_rental_count_by_title": TITLE_COUNTS_SQL,
    "category_rental_count": CATEGORY_COUNTS_SQL,
}

# Row counts of every target after a migration into empty targets.
MIGRATE_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in {**MIGRATE_SQL, **DERIVED_SQL}.items()
)
