"""Records that belong together without saying so: payments without their rental, patrons registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.operators.groups import linked_groups
from reelshift.operators.running import latest_before
from reelshift.plans.common import LATEST, keyed, latest_rentals
from reelshift.sources.tables import Source, tables

MATCH_PAYMENTS_SQL = f"""
SELECT p.payment_id, p.customer_id, p.payment_date, p.amount, r.rental_id, r.rental_date
FROM {LATEST['payment']} p LEFT JOIN LATERAL (SELECT rental_id, rental_date FROM {LATEST['rental']} r
  WHERE r.customer_id = p.customer_id AND r.rental_date <= p.payment_date ORDER BY rental_date DESC, rental_id DESC LIMIT 1) r ON true
WHERE p.rental_id IS NULL
"""


def match_unlinked_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Each payment without a rental, with its customer's latest rental up to that moment.

    Rentals and payments of a customer are put in one order of time, and each payment takes the
    rental that stands last before it; ties go to the larger rental_id. The order is kept per
    customer and day, so a house account's rentals spread over as many tasks as it has days.
    Payments without a customer, or before the first rental, stay without one.
    """
    src = tables(spark, source)
    payments = keyed(src, "payment", ["customer_id", "rental_id", "amount", "payment_date"]).filter("rental_id IS NULL").drop("rental_id")
    known = payments.filter("customer_id IS NOT NULL")
    rentals = latest_rentals(src, ["customer_id", "rental_date"]).join(known.select("customer_id").distinct(), "customer_id", "left_semi")
    events = rentals.select(
        "customer_id", F.col("rental_date").alias("at"), F.struct("rental_date", "rental_id").alias("rental")
    ).unionByName(
        known.select("customer_id", F.col("payment_date").alias("at"), F.struct("payment_id", "payment_date", "amount").alias("payment")),
        allowMissingColumns=True,
    )
    order = [F.col("payment").isNotNull(), F.col("rental.rental_id")]  # at one moment, rentals come first
    days = events.withColumn("day", F.date_trunc("day", "at")).withColumns({"late": order[0], "id": order[1]})
    found = latest_before(days, "customer_id", "day", ["at", "late", "id"], "rental", "match").filter("payment IS NOT NULL")
    matched = found.select("payment.payment_id", "customer_id", "payment.payment_date", "payment.amount", "match.rental_id", "match.rental_date")
    return matched.unionByName(payments.filter("customer_id IS NULL"), allowMissingColumns=True)


SAME_PATRONS_SQL = r"""
WITH RECURSIVE p AS (SELECT customer_id, address_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
    regexp_replace(lower(coalesce(first_name, '') || coalesce(last_name, '')), '\s', '', 'g') AS plain,
    nullif(regexp_replace(lower(email), '\s', '', 'g'), '') AS mail
  FROM patron QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
m AS (SELECT a.customer_id AS a, b.customer_id AS b FROM p a JOIN p b ON a.address_id = b.address_id AND a.customer_id <> b.customer_id
    WHERE levenshtein(a.plain, b.plain) <= 2
  UNION SELECT a.customer_id, b.customer_id FROM p a JOIN p b ON a.mail = b.mail AND a.customer_id <> b.customer_id
    WHERE levenshtein(a.plain, b.plain) <= 2),
r AS (SELECT a, a AS b FROM m UNION SELECT r.a, m.b FROM r JOIN m ON m.a = r.b)
SELECT g.a AS customer_id, g.group_id, p.name FROM (SELECT a, min(b) AS group_id FROM r GROUP BY a) g JOIN p ON p.customer_id = g.a
"""

EDITS = 2


def close_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of different names of one block that differ by at most two edits.

    ``names`` has (block, name, id), one row per block and name; the result holds ids. Of two
    names so close, cut the shorter into three pieces: an edit spoils one piece, so one piece
    stands unchanged in the longer name, moved by at most two places. An equality join on
    block, length and piece therefore finds all candidates, without comparing all of a block.
    """
    size = F.length("name")
    pieces, probes = [], []
    for i in range(EDITS + 1):
        begin = lambda n, i=i: F.floor(n * i / (EDITS + 1)).cast("int")
        piece = lambda text, n, at, i=i: F.substring(text, at + 1, begin(n, i + 1) - begin(n, i))
        pieces.append(F.struct(size.alias("size"), F.lit(i).alias("nth"), piece(F.col("name"), size, begin(size)).alias("piece")))
        for shorter in range(EDITS + 1):
            n = size - shorter
            for moved in range(-EDITS, EDITS + 1):
                at = begin(n) + moved
                probe = F.struct(n.alias("size"), F.lit(i).alias("nth"), piece(F.col("name"), n, at).alias("piece"))
                probes.append(F.when((n >= 0) & (at >= 0), probe))
    index = names.select("block", "name", "id", F.explode(F.array(*pieces)).alias("key"))
    search = names.select("block", F.col("name").alias("other"), F.col("id").alias("other_id"), F.explode(F.array_distinct(F.array(*probes))).alias("key"))
    near = index.join(search.filter("key IS NOT NULL"), ["block", "key"]).filter(F.col("name") != F.col("other"))
    near = near.filter(F.levenshtein("name", "other", EDITS).between(0, EDITS))
    return near.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()


def likely_same_patrons(spark: SparkSession, source: Source) -> DataFrame:
    """Patrons who are probably registered more than once: (customer_id, group_id, name).

    Patrons match who share an address or an email and whose names, without case and white space,
    differ by at most two edits. Matches chain, and ``group_id`` is the group's smallest
    customer_id. Patrons with equal names in a block are linked to the smallest of them, and
    only different names are compared, so neither a common name nor a shared address costs
    the square of its patrons.
    """
    src = tables(spark, source)
    patrons = keyed(src, "patron", ["first_name", "last_name", "email", "address_id"])
    bare = lambda column: F.regexp_replace(F.lower(column), r"(?U)\s", "")
    first, last = F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))
    address = F.concat(F.lit("address "), F.col("address_id").cast("string"))
    email = F.when(bare(F.col("email")) != "", F.concat(F.lit("email "), bare(F.col("email"))))
    blocks = patrons.select("customer_id", bare(F.concat(first, last)).alias("name"), F.explode(F.array(address, email)).alias("block"))
    blocks = blocks.filter("block IS NOT NULL")
    names = blocks.groupBy("block", "name").agg(F.min("customer_id").alias("id"))
    several = names.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1")
    equal = blocks.join(names, ["block", "name"]).select(F.col("id").alias("a"), F.col("customer_id").alias("b")).filter("a <> b")
    groups = linked_groups(equal.union(close_names(names.join(several, "block", "left_semi"))), "same-patrons")
    return groups.join(patrons, groups.node == patrons.customer_id).select(
        "customer_id", F.col("root").alias("group_id"), F.concat(first, F.lit(" "), last).alias("name")
    )
