"""Finding films by word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.plans.common import LATEST, keyed
from reelshift.sources.store import TableStore
from reelshift.sources.tables import Source, tables

#: A quoted word and the positions at which it stands in the film's text.
TOKEN = r"^'([^']+)':([0-9]+(?:,[0-9]+)*)\z"


def film_search_index(spark: SparkSession, source: Source, store: TableStore | None = None) -> DataFrame:
    """Build the keyed table (word, film_id, title, occurrences) from the films' search tokens.

    Words stay exactly as stored, and none is left out for being common. Entries that are
    not a quoted word with positions are skipped. Rows are grouped by word and film
    together, so a word that all films share is spread over all tasks.
    """
    store = store or TableStore.fresh(spark, "search-index")
    films = keyed(tables(spark, source), "film", ["title", "fulltext"], strict=True)
    entries = films.select("film_id", "title", F.explode(F.split("fulltext", " ")).alias("entry")).filter(F.col("entry").rlike(TOKEN))
    words = entries.select(
        F.regexp_extract("entry", TOKEN, 1).alias("word"), "film_id", "title",
        F.size(F.split(F.regexp_extract("entry", TOKEN, 2), ",")).alias("positions"),
    )
    index = words.groupBy("word", "film_id", "title").agg(F.sum("positions").alias("occurrences"))
    return store.write("film_search_index", index, ["word", "film_id"])


FILM_SEARCH_INDEX_SQL = f"""
WITH entries AS (SELECT film_id, title, unnest(string_split(fulltext, ' ')) AS entry FROM {LATEST['film']}),
words AS (SELECT film_id, title, regexp_extract(entry, '^''([^'']+)'':(.*)$', 1) AS word,
                 len(string_split(regexp_extract(entry, '^''([^'']+)'':(.*)$', 2), ',')) AS positions
          FROM entries WHERE regexp_matches(entry, '^''[^'']+'':[0-9]+(,[0-9]+)*$'))
SELECT word, film_id, title, CAST(sum(positions) AS BIGINT) AS occurrences FROM words GROUP BY ALL
"""
