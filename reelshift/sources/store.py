"""Keyed target tables kept as immutable Parquet snapshots.

Parquet files cannot be updated in place, and overwriting a folder that the same plan
reads destroys the input. So every write of a table goes to a new snapshot folder, and a
small manifest file names the current snapshot of each table together with its key. A
new manifest is created with a fresh sequence number only after all of its snapshots
were written successfully, which gives three guarantees:

- several tables written "as one unit" (a cascading delete, a store opening) become
  visible together or not at all;
- a job stopped half-way leaves at most an unreferenced snapshot folder behind, which no
  reader ever sees;
- a restarted job can ask which targets a given run already completed.

The manifest also records, per streaming job, the last micro-batch applied, so a replayed
batch is skipped rather than applied twice. File operations use the Hadoop FileSystem of
the session, so the root may be on HDFS, S3 or a local disk alike.

Independent tables are written as concurrent Spark jobs (one driver thread each, at most
``spark.reelshift.parallelWrites`` at a time, default 8), so small tables do not queue
behind each other and a large one keeps the whole cluster busy.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelshift.session import fresh_folder


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path itself, from the session's configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, whole or not at all; fails if it exists.

    The text goes to a temporary name first, so a writer stopped half-way leaves no
    part of it under the real one. It then gets its name in one step that never replaces a
    file, so of several writers only one succeeds (on object stores whose client cannot
    rename in one step, that is up to the client).
    """
    fs, p = hadoop_path(spark, path)
    draft = p.getParent().suffix(f"/.{p.getName()}-{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(draft.toUri().getPath(), p.toUri().getPath())
        else:
            jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
                fs.makeQualified(draft), fs.makeQualified(p), options
            )
    except Exception as err:
        if isinstance(err, FileExistsError) or "AlreadyExists" in str(err):
            raise FileExistsError(f"{path} already exists") from err
        raise
    finally:
        fs.delete(draft, False)


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        reader.close()


def parallel_writes(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.reelshift.parallelWrites", "8"))


def run_concurrently(spark: SparkSession, tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from driver threads; results by name, first error raised."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(len(tasks), parallel_writes(spark))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_scratch(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to a new folder and read it back.

    Later jobs then start from the written files: the lineage is cut, the result is
    computed once however many jobs read it, and a lost executor costs a re-read of
    the files instead of a recomputation from the sources.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


class ConcurrentChange(RuntimeError):
    """Another writer changed a table after this one read it."""


class TableStore:
    """A namespace of keyed tables under one root folder.

    A new snapshot replaces the one that was current, for this object, when it was written. If
    another writer has replaced that one since, publishing fails with ``ConcurrentChange``
    instead of undoing the other's change; ``refresh`` and run the job again. Every job that
    changes tables at the same time as others needs a store object of its own.
    """

    MANIFESTS = "_manifest"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.Lock()
        self._current: dict | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "store") -> TableStore:
        """An empty store in a new folder under the shared working folder."""
        return cls(spark, fresh_folder(spark, purpose))

    # -- manifest -------------------------------------------------------------------

    def _manifest_names(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, f"{self.root}/{self.MANIFESTS}") if n.endswith(".json"))

    def _load(self) -> dict:
        names = self._manifest_names()
        if not names:
            return {"version": 0, "tables": {}, "runs": {}, "streams": {}, "loaded": {}}
        return json.loads(read_small_file(self.spark, f"{self.root}/{self.MANIFESTS}/{names[-1]}"))

    def manifest(self) -> dict:
        """The latest manifest; cached after this store object's own reads and publishes."""
        if self._current is None:
            self._current = self._load()
        return self._current

    def refresh(self) -> None:
        """Forget the cached manifest, to see what other writers published since."""
        self._current = None

    def publish(
        self,
        entries: Mapping[str, dict],
        run: tuple[str, Iterable[str]] | None = None,
        stream: tuple[str, int] | None = None,
        loaded: Mapping[str, int] | None = None,
    ) -> int:
        """Make the staged snapshots current together; optionally record progress with them.

        ``loaded`` maps tables to the time, in microseconds since 1970, up to which they hold
        their source's rows.
        """
        with self._lock:
            return self._publish(entries, run, stream, loaded or {})

    def _publish(self, staged, run, stream, loaded) -> int:
        for _ in range(20):
            current = self.manifest()
            entries = {}
            for name, entry in staged.items():
                held = current["tables"].get(name)
                if entry["path"] is None and held:
                    continue  # another writer created the table first
                if "replaces" in entry and entry["replaces"] != (held and held["path"]):
                    raise ConcurrentChange(f"table {name!r} was changed by another writer since it was read")
                entries[name] = {k: v for k, v in entry.items() if k != "replaces"}
            new = {
                "version": current["version"] + 1,
                "tables": {**current["tables"], **entries},
                "runs": {k: list(v) for k, v in current.get("runs", {}).items()},
                "streams": dict(current.get("streams", {})),
                "loaded": {**current.get("loaded", {}), **loaded},
            }
            if run is not None:
                run_id, names = run
                done = new["runs"].setdefault(run_id, [])
                done.extend(n for n in names if n not in done)
            if stream is not None:
                new["streams"][stream[0]] = stream[1]
            path = f"{self.root}/{self.MANIFESTS}/v{new['version']:012d}.json"
            try:
                write_small_file(self.spark, path, json.dumps(new, sort_keys=True))
                self._current = new
                return new["version"]
            except FileExistsError:
                self.refresh()
        raise RuntimeError(f"could not publish to {self.root}: too many concurrent writers")

    # -- tables ---------------------------------------------------------------------

    def has(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def names(self) -> list[str]:
        return sorted(self.manifest()["tables"])

    def key(self, name: str) -> list[str]:
        return list(self._entry(name)["key"])

    def _entry(self, name: str) -> dict:
        tables = self.manifest()["tables"]
        if name not in tables:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return tables[name]

    def read(self, name: str) -> DataFrame:
        """The current snapshot of a table, read from storage."""
        entry = self._entry(name)
        schema = StructType.fromJson(json.loads(entry["schema"]))
        if entry["path"] is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(entry["path"])

    def is_filled(self, name: str) -> bool:
        """True for a table that has been written, not just created."""
        return self.has(name) and not self.is_empty_table(name)

    def is_empty_table(self, name: str) -> bool:
        """True for a table created empty and never written since."""
        return self._entry(name)["path"] is None

    def stage(self, name: str, df: DataFrame, key: Sequence[str]) -> dict:
        """Write a new snapshot of a table without making it current yet."""
        held = self.manifest()["tables"].get(name)
        path = f"{self.root}/{name}/snap-{uuid.uuid4().hex}"
        out = df.sortWithinPartitions(*key) if key else df
        out.write.mode("errorifexists").parquet(path)
        return {"path": path, "key": list(key), "schema": df.schema.json(), "replaces": held and held["path"]}

    def write(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Stage and publish one table; returns the table as read back from storage."""
        self.publish({name: self.stage(name, df, key)})
        return self.read(name)

    def write_together(self, frames: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
        """Write several tables as one unit: all become current, or none does."""
        tasks = {name: (lambda df=df, key=key, name=name: self.stage(name, df, key)) for name, (df, key) in frames.items()}
        self.publish(run_concurrently(self.spark, tasks))

    def create(self, name: str, ddl: str, key: Sequence[str]) -> bool:
        """Create an empty typed table if it does not exist; keep existing data. True if created."""
        return bool(self.create_many({name: (ddl, key)}))

    def create_many(self, specs: Mapping[str, tuple[str, Sequence[str]]]) -> list[str]:
        """Create every absent table of ``specs`` (name -> (ddl, key)) in one publish.

        An empty table is recorded with its schema only; no file is written until the
        first snapshot. Returns the names created now.
        """
        missing = {n: spec for n, spec in specs.items() if not self.has(n)}
        if not missing:
            return []
        entries = {}
        for name, (ddl, key) in missing.items():
            schema = self.spark.createDataFrame([], ddl).schema
            entries[name] = {"path": None, "key": list(key), "schema": schema.json()}
        self.publish(entries)
        return list(missing)

    def completed(self, run_id: str) -> list[str]:
        return list(self.manifest().get("runs", {}).get(run_id, []))

    def stream_batch(self, stream: str) -> int:
        """The last micro-batch id applied for a stream, or -1."""
        return int(self.manifest().get("streams", {}).get(stream, -1))

    def loaded_until(self, name: str) -> int | None:
        """The time up to which a table holds its source's rows (see ``publish``), if a load recorded it."""
        return self.manifest().get("loaded", {}).get(name)
