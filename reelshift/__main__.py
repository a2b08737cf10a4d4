"""Run a job from the command line.

    python -m reelshift migrate --source /data/extract --store hdfs:///warehouse/rental
    spark-submit reelshift/__main__.py purge --source /data/extract --store hdfs:///warehouse/rental

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings come
from the launcher (``--local`` builds the package's tuned local session instead). The
job's result is shown (``--show``) or written as Parquet (``--output``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelshift.plans import checks, derived, migrate, mutations, runs
from reelshift.session import local_session
from reelshift.sources.store import TableStore

JOBS = {
    "migrate": lambda spark, source, store: migrate.migrate_all(spark, source, store),
    "migrate-replace": lambda spark, source, store: migrate.migrate_all(spark, source, store, mode="replace"),
    "resume": lambda spark, source, store: migrate.migrate_restart(spark, source, store),
    "reports": lambda spark, source, store: runs.rental_report_suite(spark, source, store),
    "refresh": lambda spark, source, store: derived.refresh_derived_tables(spark, source, store),
    "purge": lambda spark, source, store: mutations.short_film_purge(spark, source, store=store),
    "key-check": lambda spark, source, store: checks.key_check(spark, source, store),
    "orphan-scan": lambda spark, source, store: checks.orphan_scan(spark, source),
    "reconcile": lambda spark, source, store: checks.migration_reconcile(spark, source, store),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelshift", description="Film-rental migration and reporting jobs on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder holding one <table>.parquet per source table")
    parser.add_argument("--store", help="root folder of the keyed target tables (default: a new folder)")
    parser.add_argument("--output", help="write the job's result as Parquet to this new folder")
    parser.add_argument("--show", type=int, help="print only so many rows, as a table (default: every row, as JSON lines)")
    parser.add_argument("--local", action="store_true", help="run on a local session with the package defaults")
    args = parser.parse_args(argv)

    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    store = TableStore(spark, args.store) if args.store else TableStore.fresh(spark, args.job)
    result = JOBS[args.job](spark, args.source, store)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    elif args.show is not None:
        result.show(args.show, truncate=False)
    else:
        lines = result.select(F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("line"))
        for row in lines.toLocalIterator():
            print(row.line)
    print(f"store: {store.root}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
