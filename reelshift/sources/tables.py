"""Reading source tables with their declared schema.

A *source* is either a folder holding one Parquet dataset per table (``<folder>/<name>.parquet``)
or a mapping from table name to ``DataFrame`` (handy for small frames built in tests or for
tables that come from JDBC). Either way every table is conformed to its declared columns:
matched by name, cast to the declared type where it differs, undeclared columns dropped and a
missing declared column reported as an error. The read stays lazy, so Catalyst still prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.schema import SOURCES
from reelshift.sources.store import path_exists

Source = str | Mapping[str, DataFrame]


def parse_columns(columns: str | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Declared columns given as a DDL string (``"id bigint, name string"``) or as pairs."""
    if isinstance(columns, str):
        return _split_ddl(columns)
    return [(c, t) for c, t in columns]


def _split_ddl(ddl: str) -> list[tuple[str, str]]:
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                name, typ = part.split(None, 1)
                out.append((name, typ.strip()))
            start = i + 1
    return out


def conform(df: DataFrame, columns: Sequence[tuple[str, str]], what: str = "source") -> DataFrame:
    """Select the declared columns by name, casting where the stored type differs."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c, _ in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks declared column(s) {missing}; it has {sorted(present)}")
    return df.select(
        [F.col(c) if present[c] == t else F.col(c).cast(t).alias(c) for c, t in columns]
    )


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Source tables by name, each read lazily and conformed to its declared schema.

    ``strict`` views are for jobs that write keyed tables: they collapse every table to
    one row per key even where the extract promises it, so a broken promise can never
    put two rows under one key of a target.
    """

    def __init__(self, spark: SparkSession, source: Source, strict: bool = False):
        self.spark = spark
        self.source = source
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def is_keyed(self, name: str) -> bool:
        """True when the table is known to hold one row per key already."""
        return False

    def has(self, name: str) -> bool:
        if isinstance(self.source, Mapping):
            return name in self.source
        return path_exists(self.spark, f"{self.source.rstrip('/')}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = SOURCES[name]
            if isinstance(self.source, Mapping):
                if name not in self.source:
                    raise KeyError(f"source has no table {name!r}")
                raw = self.source[name]
            else:
                raw = read_parquet_table(self.spark, self.source, name)
            self._cache[name] = conform(raw, spec.columns, f"source table {name!r}")
        return self._cache[name]


class KeyedTargets(Tables):
    """Source tables answered from migrated keyed targets where the store has them.

    A migrated target already holds one row per key, so jobs reading it skip the
    collapse (and its shuffle). Columns the target dropped read as NULL and converted
    columns are cast back to their source type (a 32-bit float amount to its two-place
    decimal, which is exact). Tables without a target come from ``source`` as usual.
    """

    def __init__(self, spark: SparkSession, source: Source, store, targets: Mapping[str, str], strict: bool = False):
        super().__init__(spark, source, strict)
        self.store = store
        self.targets = {s: t for s, t in targets.items() if store.has(t) and not store.is_empty_table(t)}

    def is_keyed(self, name: str) -> bool:
        return name in self.targets

    def has(self, name: str) -> bool:
        return name in self.targets or super().has(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.targets:
            return super().__getitem__(name)
        if name not in self._cache:
            df = self.store.read(self.targets[name])
            present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
            cols = []
            for c, t in SOURCES[name].columns:
                if c not in present:
                    cols.append(F.lit(None).cast(t).alias(c))
                elif present[c] != t:
                    cols.append(F.col(c).cast(t).alias(c))
                else:
                    cols.append(F.col(c))
            self._cache[name] = df.select(cols)
        return self._cache[name]


def tables(spark: SparkSession, source: Source | Tables, strict: bool = False) -> Tables:
    """A view of ``source``; a view passed in is used as it is."""
    return source if isinstance(source, Tables) else Tables(spark, source, strict)


def extract(
    spark: SparkSession,
    columns: str | Sequence[tuple[str, str]],
    *,
    table: str | None = None,
    query: str | None = None,
    source: Source | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a source table, or the result of a source query, into a distributed table.

    With ``format="parquet"`` the table is ``<source>/<table>.parquet`` and a query runs in
    Spark SQL over temporary views of all declared source tables. With ``format="jdbc"``
    the table or query is sent to the database through Spark's JDBC source (connection
    settings in ``options``); a numeric ``partition_column`` with bounds splits the read
    over ``num_partitions`` parallel range queries. The result has exactly the declared
    columns and types. Errors are raised, never turned into an empty result.
    """
    declared = parse_columns(columns)
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    if format == "jdbc":
        reader = spark.read.format("jdbc").options(**(options or {}))
        reader = reader.option("dbtable", table) if table else reader.option("query", query)
        if partition_column:
            if table is None:
                raise ValueError("a partitioned JDBC read needs a table, not a query")
            if lower_bound is None or upper_bound is None:
                raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
            )
        raw = reader.load()
    elif query is not None:
        src = tables(spark, source)
        for name, spec in SOURCES.items():
            if src.has(name):
                src[name].createOrReplaceTempView(name)
        raw = spark.sql(query)
    else:
        if source is None:
            raise ValueError("a table read needs a source")
        if isinstance(source, Mapping):
            raw = source[table]
        else:
            raw = spark.read.format(format).options(**(options or {})).load(f"{source.rstrip('/')}/{table}.{format}")
    return conform(raw, declared, f"source {table or 'query'}")
