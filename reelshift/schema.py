"""Declared tables of the rental database.

``SOURCES`` lists each source table with its columns and Spark types, its primary key
and the column that orders versions of one key (the newest version wins). The extract
holds one row per key for every table except rental (re-sent versions) and payment
(repeated copies); the store table is optional, since some extracts carry store ids
without a table of their own.

``EDGES`` lists every parent-child reference. Nothing enforces them in the source, so
any of them may dangle; the checks in ``plans.checks`` count where they do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    order: str | None = None
    optional: bool = False
    # True when rows that agree on the key and the order column are identical copies,
    # so the newest version of a key can be found by aggregation instead of a sort.
    identical_ties: bool = False
    # True when the extract holds one row per key (what key_check verifies), so reads
    # need no collapse; writes to keyed targets collapse regardless.
    unique: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


def _spec(name, columns, key, order="last_update", optional=False, identical_ties=False, unique=True) -> TableSpec:
    parts = re.split(r",(?![^()]*\))", columns)
    cols = tuple(tuple(part.strip().split(" ", 1)) for part in parts)
    return TableSpec(name, cols, tuple(key), order, optional, identical_ties, unique)


SOURCES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec(
            "film",
            "film_id bigint, title string, description string, release_year int, language_id bigint,"
            " rental_duration int, rental_rate decimal(4,2), length int, replacement_cost decimal(5,2),"
            " rating string, last_update timestamp, special_features array<string>, fulltext string",
            ["film_id"],
        ),
        _spec(
            "film_category",
            "film_id bigint, category_id bigint, category_name string, last_update timestamp",
            ["film_id", "category_id"],
        ),
        _spec("inventory", "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp", ["inventory_id"]),
        _spec(
            "rental",
            "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint,"
            " return_date timestamp, staff_id bigint, last_update timestamp",
            ["rental_id"],
            identical_ties=True,
            unique=False,
        ),
        _spec(
            "payment",
            "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2),"
            " payment_date timestamp",
            ["payment_id"],
            order="payment_date",
            identical_ties=True,
            unique=False,
        ),
        _spec(
            "patron",
            "customer_id bigint, store_id bigint, first_name string, last_name string, email string,"
            " address_id bigint, activebool boolean, create_date date, active int, last_update timestamp",
            ["customer_id"],
        ),
        _spec(
            "address",
            "address_id bigint, address string, address2 string, district string, city_id bigint,"
            " postal_code string, phone string, last_update timestamp",
            ["address_id"],
        ),
        _spec("city", "city_id bigint, city string, country_id bigint, last_update timestamp", ["city_id"]),
        _spec("country", "country_id bigint, country string, last_update timestamp", ["country_id"]),
        _spec(
            "staff",
            "staff_id bigint, first_name string, last_name string, address_id bigint, email string,"
            " store_id bigint, active boolean, username string, password string, last_update timestamp",
            ["staff_id"],
        ),
        _spec("actor", "actor_id bigint, first_name string, last_name string, last_update timestamp", ["actor_id"]),
        _spec("film_actor", "actor_id bigint, film_id bigint, last_update timestamp", ["actor_id", "film_id"]),
        _spec(
            "store",
            "store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp",
            ["store_id"],
            optional=True,
            unique=False,
        ),
        # Payment lines as the tills sent them, not yet checked.
        _spec(
            "till_payment",
            "store_id bigint, payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,"
            " amount decimal(5,2), payment_date timestamp",
            ["payment_id"],
            order=None,
            optional=True,
            unique=False,
        ),
    ]
}


@dataclass(frozen=True)
class Edge:
    child: str
    column: str
    parent: str
    parent_key: str

    @property
    def child_label(self) -> str:
        return f"{self.child}.{self.column}"

    @property
    def parent_label(self) -> str:
        return f"{self.parent}.{self.parent_key}"


# Every parent-child reference of the rental schema: child column -> parent key.
EDGES: tuple[Edge, ...] = (
    Edge("inventory", "film_id", "film", "film_id"),
    Edge("rental", "inventory_id", "inventory", "inventory_id"),
    Edge("rental", "customer_id", "patron", "customer_id"),
    Edge("payment", "customer_id", "patron", "customer_id"),
    Edge("rental", "staff_id", "staff", "staff_id"),
    Edge("payment", "staff_id", "staff", "staff_id"),
    Edge("payment", "rental_id", "rental", "rental_id"),
    Edge("patron", "address_id", "address", "address_id"),
    Edge("staff", "address_id", "address", "address_id"),
    Edge("address", "city_id", "city", "city_id"),
    Edge("city", "country_id", "country", "country_id"),
    Edge("film_actor", "actor_id", "actor", "actor_id"),
    Edge("film_actor", "film_id", "film", "film_id"),
    Edge("film_category", "film_id", "film", "film_id"),
)

# The chain a short-film purge follows by default: copies of doomed films, then the
# rentals of doomed copies. Payments and actor links are left alone.
PURGE_EDGES: tuple[Edge, ...] = (
    Edge("inventory", "film_id", "film", "film_id"),
    Edge("rental", "inventory_id", "inventory", "inventory_id"),
)

# The same chain continued down to the payments of doomed rentals.
PURGE_EDGES_WITH_PAYMENTS: tuple[Edge, ...] = PURGE_EDGES + (Edge("payment", "rental_id", "rental", "rental_id"),)
