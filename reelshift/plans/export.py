"""Fixed-width text export of the customer list preview.

Fields are left-aligned and padded with spaces to their width; a longer value is written
whole and pushes the later fields right (a minimum width, never a cut). NULL is written
as an empty field and numbers as plain digits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.plans.reports import CUSTOMER_LIST_PREVIEW_SQL, customer_list_preview
from reelshift.sources.store import TableStore
from reelshift.sources.tables import Source

# Column order, header word and field width of the export, as the report prints them.
FIELDS = [
    ("id", "id", 5),
    ("name", "name", 22),
    ("address", "address", 40),
    ("postal_code", "zip", 6),
    ("phone", "phone", 14),
    ("city", "city", 27),
    ("country", "country", 20),
    ("notes", "notes", 7),
    ("sid", "sid", 2),
]
RULE_WIDTH = 144
LINE_FORMAT = "".join(f"%-{w}s" for _, _, w in FIELDS)


def fixed_width_lines(rows: DataFrame) -> DataFrame:
    """Header, rule and one line per row (in id order) as (line_no, line)."""
    spark = rows.sparkSession
    head = spark.createDataFrame(
        [(1, LINE_FORMAT % tuple(h for _, h, _ in FIELDS)), (2, "-" * RULE_WIDTH)], "line_no int, line string"
    )
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c, _, _ in FIELDS]
    body = rows.select(
        (F.row_number().over(Window.orderBy("id")) + F.lit(2)).cast("int").alias("line_no"),
        F.format_string(LINE_FORMAT, *fields).alias("line"),
    )
    return head.unionByName(body)


def format_export(
    spark: SparkSession,
    source: Source,
    store: TableStore | None = None,
    n: int = 10,
    path: str | None = None,
) -> DataFrame:
    """Write the first ``n`` customer-list rows as fixed-width text; returns (line_no, line).

    The text goes to ``path`` (a new folder), by default
    ``<store root>/customer_list_preview-<run id>.txt``, as one file with the lines in order.
    The list is read from ``store`` when it holds one, else built from ``source``.
    """
    store = store or TableStore.fresh(spark, "export")
    stored = store if store.has("customer_list") else None
    lines = fixed_width_lines(customer_list_preview(spark, source, n, store=stored))
    path = path or f"{store.root}/customer_list_preview-{uuid.uuid4().hex}.txt"
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)
    return lines


FORMAT_EXPORT_SQL = f"""
WITH p AS ({CUSTOMER_LIST_PREVIEW_SQL})
SELECT 1 AS line_no, printf('{LINE_FORMAT}', {', '.join(repr(h) for _, h, _ in FIELDS)}) AS line
UNION ALL SELECT 2, repeat('-', {RULE_WIDTH})
UNION ALL SELECT CAST(2 + row_number() OVER (ORDER BY id) AS INTEGER),
       printf('{LINE_FORMAT}', {', '.join(f"coalesce(CAST({c} AS VARCHAR), '')" for c, _, _ in FIELDS)})
FROM p
"""
