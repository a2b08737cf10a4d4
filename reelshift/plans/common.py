"""Shared steps of the jobs: keyed views of source tables and payment totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.operators.keyed import latest_by_aggregate, latest_per_key
from reelshift.schema import SOURCES
from reelshift.sources.tables import Tables


def keyed(src: Tables, name: str, columns: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """A source table with one row per key: each key's newest version.

    With ``columns``, only the key, those columns and the order column are read, so the
    Parquet scan prunes the rest; the order column is dropped again unless asked for.
    Tables the extract holds with one row per key are read as they are, without a
    shuffle, unless ``strict`` (or a strict view) asks for the collapse anyway, as jobs
    that write keyed tables do.
    """
    spec = SOURCES[name]
    df = src[name]
    if src.is_keyed(name) or (spec.unique and not (strict or src.strict)):
        return df if columns is None else df.select(*dict.fromkeys([*spec.key, *columns]))
    if columns is not None:
        wanted = list(dict.fromkeys([*spec.key, *columns, *([spec.order] if spec.order else [])]))
        df = df.select(*wanted)
    if spec.identical_ties and spec.order:
        out = latest_by_aggregate(df, spec.key, spec.order, f"{name} row")
    else:
        out = latest_per_key(df, spec.key, spec.order, f"{name} row")
    if columns is not None:
        out = out.select(*dict.fromkeys([*spec.key, *columns]))
    return out


def key_count(src: Tables, name: str, column: str):
    """An exact count of distinct values of a table's single-column key.

    Where the extract holds one row per key this is a plain count, aggregated map-side
    with no shuffle of the key values; otherwise a distinct count.
    """
    spec = SOURCES[name]
    if spec.unique and not src.strict and list(spec.key) == [column]:
        return F.count(column)
    return F.count_distinct(column)


def latest_rentals(src: Tables, columns: Sequence[str]) -> DataFrame:
    """Each rental once, with the given columns from its newest version."""
    return keyed(src, "rental", columns)


def payments_once(src: Tables, columns: Sequence[str]) -> DataFrame:
    """Each payment once (repeated payment rows are identical copies)."""
    return keyed(src, "payment", columns)


def payment_totals(src: Tables, by: str) -> DataFrame:
    """Exact decimal sum of amount per non-NULL ``by`` column, each payment once.

    Payments are collapsed per payment_id first, then summed with map-side partial
    aggregation, so a key holding a large share of all payments (a house account)
    still arrives at its reducer as one partial sum per map task.
    """
    pay = payments_once(src, [by, "amount"])
    return pay.filter(F.col(by).isNotNull()).groupBy(by).agg(F.sum("amount").alias("total"))


# Shared SQL fragments: each table collapsed to one row per key (newest version first).
LATEST = {
    "rental": "(SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)",
    "payment": "(SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_date DESC) = 1)",
    "inventory": "(SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1)",
    "film": "(SELECT * FROM film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY last_update DESC) = 1)",
    "patron": "(SELECT * FROM patron QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)",
    "staff": "(SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY last_update DESC) = 1)",
    "actor": "(SELECT * FROM actor QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY last_update DESC) = 1)",
    "address": "(SELECT * FROM address QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY last_update DESC) = 1)",
    "city": "(SELECT * FROM city QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY last_update DESC) = 1)",
    "country": "(SELECT * FROM country QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY last_update DESC) = 1)",
    "film_category": "(SELECT DISTINCT film_id, category_id, category_name FROM film_category)",
    "film_actor": "(SELECT DISTINCT actor_id, film_id FROM film_actor)",
}
