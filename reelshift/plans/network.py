"""Actors connected by the films they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.session import fresh_folder
from reelshift.sources.store import write_scratch
from reelshift.sources.tables import Source, tables

ACTOR_DISTANCE_SQL = """
WITH RECURSIVE d AS (SELECT min(actor_id) AS actor_id, 0 AS distance FROM film_actor
  UNION SELECT b.actor_id, d.distance + 1 FROM d JOIN film_actor a ON a.actor_id = d.actor_id JOIN film_actor b ON b.film_id = a.film_id
  WHERE d.distance < 30)
SELECT actor_id, CAST(min(d.distance) AS INT) AS distance FROM (SELECT DISTINCT actor_id FROM film_actor) LEFT JOIN d USING (actor_id) GROUP BY 1
"""


def actor_distance(spark: SparkSession, source: Source, start: int | None = None) -> DataFrame:
    """How many shared films separate every actor from ``start`` (default: the smallest id): (actor_id, distance).

    A breadth-first search: each round takes the films of the actors found last, and from these
    the actors not found before. Used films leave the table of links, so each is followed
    once, and pairs of actors are never listed. Actors who can't be reached have no distance.
    """
    links = tables(spark, source)["film_actor"].select("actor_id", "film_id").distinct()
    keep = lambda df, what: write_scratch(spark, df, fresh_folder(spark, f"actor-{what}"))
    links = keep(links, "links")
    actors = links.select("actor_id").distinct()
    if start is None:
        start = links.agg(F.min("actor_id")).first()[0]
    found = keep(actors.filter(F.col("actor_id") == start).withColumn("distance", F.lit(0)), "found")
    reached, distance = found, 0
    while not found.isEmpty():
        distance += 1
        films = keep(links.join(found, "actor_id", "left_semi").select("film_id").distinct(), "films")
        cast = links.join(films, "film_id", "left_semi").select("actor_id").distinct()
        found = keep(cast.join(reached, "actor_id", "left_anti").withColumn("distance", F.lit(distance)), "found")
        links = keep(links.join(films, "film_id", "left_anti"), "links")
        reached = reached.union(found)
    return actors.join(reached, "actor_id", "left")
