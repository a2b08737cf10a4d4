"""Column expressions used by the migrations and reports.

All of them are built from Spark's own functions, so they run inside whole-stage
generated code on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_from_id(c: str | Column) -> Column:
    """The UUID whose 128-bit value is the integer id, as canonical lower-case text.

    The id is written as 32 hexadecimal digits, zero-padded on the left and grouped
    8-4-4-4-12, so 1000 becomes 00000000-0000-0000-0000-0000000003e8. The mapping is one
    to one and sorting the text sorts like the ids. A negative id has no such UUID and
    fails the job; NULL stays NULL.
    """
    c = _col(c)
    h = F.lpad(F.lower(F.hex(c)), 32, "0")
    text = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c < 0, F.raise_error(F.concat(F.lit("a negative id has no UUID: "), c.cast("string"))))
        .otherwise(text)
    )


def to_float32(c: str | Column) -> Column:
    """A decimal as the nearest 32-bit float, the target's money type."""
    return _col(c).cast("float")


def to_millis(c: str | Column) -> Column:
    """A timestamp truncated (not rounded) to whole milliseconds, the target's precision."""
    return F.date_trunc("millisecond", _col(c))


def strict_full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name, a NULL part read as empty (``'Ann '`` for no last name)."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def notes_label(activebool: str | Column) -> Column:
    """Two-way status from the boolean flag: ``'active'`` when true, else the empty string."""
    return F.when(_col(activebool), F.lit("active")).otherwise(F.lit(""))


def status_label(active: str | Column) -> Column:
    """Three-way status from the integer flag: 1 active, 0 inactive, anything else NULL."""
    a = _col(active)
    return F.when(a == 1, F.lit("active")).when(a == 0, F.lit("inactive"))


def money(c: str | Column) -> Column:
    """A money total as a double, the report type; sums stay exact decimals until here."""
    return _col(c).cast("double")
