"""Keyed tables kept in ranges of a number, so that a small batch rewrites only what it touches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.sources.store import TableStore


class RangedTable:
    """A table of a store whose rows lie in one stored table per range of ``column``.

    Each range holds ``width`` numbers and is a table ``<name>/<range>`` of the store, so a
    batch replaces the ranges it names, as one unit with whatever else is published, and
    leaves the others as they are. Rentals arrive mostly in the order of their ids, and
    re-sent ones are recent, so a batch touches few ranges however long the table is.
    """

    def __init__(self, store: TableStore, name: str, ddl: str, column: str, width: int):
        self.store, self.name, self.column, self.width = store, name, column, width
        self.schema = store.spark.createDataFrame([], ddl).schema

    def range_of(self, column: str | None = None) -> Column:
        return F.floor(F.col(column or self.column) / self.width).cast("bigint")

    def ranges_in(self, rows: DataFrame) -> list[int]:
        """The ranges that ``rows`` fall into."""
        return sorted(r[0] for r in rows.select(self.range_of()).distinct().collect())

    def read(self, ranges: Iterable[int] | None = None, staged: Mapping[str, dict] | None = None) -> DataFrame:
        """The stored rows, of some ranges or of all; ``staged`` ones count before they are published."""
        tables = {n: t for n, t in {**self.store.manifest()["tables"], **(staged or {})}.items() if n.startswith(f"{self.name}/")}
        wanted = tables if ranges is None else [f"{self.name}/{r}" for r in ranges]
        paths = [tables[n]["path"] for n in wanted if n in tables]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def stage(self, incoming: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> dict[str, dict]:
        """Write the ranges of ``incoming`` anew, as ``merge`` makes them from their stored rows.

        The result must keep at least one row in each of these ranges. Returns what to publish.
        """
        ranges = self.ranges_in(incoming)
        path = f"{self.store.root}/{self.name}/snap-{uuid.uuid4().hex}"
        rows = merge(self.read(ranges)).select(*self.schema.names, self.range_of().alias("range"))
        rows.repartition("range").write.partitionBy("range").parquet(path)
        held = self.store.manifest()["tables"]
        return {
            name: {
                "path": f"{path}/range={r}",
                "key": [self.column],
                "schema": self.schema.json(),
                "replaces": held[name]["path"] if name in held else None,
            }
            for r in ranges
            for name in [f"{self.name}/{r}"]
        }
