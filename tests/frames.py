"""Small source tables built in the tests, with every declared column present."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelshift.schema import SOURCES

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def table(spark, name: str, rows: list[dict]):
    """A source table from dicts; columns left out are NULL (last_update defaults to T0)."""
    spec = SOURCES[name]
    filled = []
    for r in rows:
        row = {c: r.get(c) for c in spec.names}
        if "last_update" in row and row["last_update"] is None and "last_update" not in r:
            row["last_update"] = T0
        for c, t in spec.columns:
            if t.startswith("decimal") and isinstance(row[c], (int, float)):
                row[c] = Decimal(str(row[c]))
        filled.append(tuple(row[c] for c in spec.names))
    return spark.createDataFrame(filled, spec.ddl)


def source(spark, **tables: list[dict]) -> dict:
    """A source mapping from table name to small DataFrame; absent tables are empty."""
    out = {}
    for name, spec in SOURCES.items():
        if spec.optional and name not in tables:
            continue
        out[name] = table(spark, name, tables.get(name, []))
    return out
