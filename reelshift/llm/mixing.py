"""Mix a corpus towards target shares of tokens per source, language and topic.

Iterative proportional fitting (raking) scales the tokens of every source, language and
topic in turn until all three sets of shares meet their targets. The result is one
probability per combination, by which documents are then sampled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import filtered, read_table, saved

DIMENSIONS = ("source", "lang", "topic")


def with_topics(docs: DataFrame, topics: int = 8, features: int = 256) -> DataFrame:
    """Add ``topic`` and ``tokens`` to documents: k-means clusters of their hashed word counts.

    The clusters are fitted on all documents, as many as there are different texts up to
    ``topics``, and assign every whole text. ``tokens`` counts words, at least 1. A null text
    counts as empty. The documents are written with their features, so texts are split once.
    """
    counted = HashingTF(numFeatures=features, inputCol="__words", outputCol="__counts")
    scaled = Normalizer(inputCol="__counts", outputCol="__features")

    words = docs.drop("topic", "tokens").withColumn("__words", F.split(F.lower(F.trim(F.coalesce("text", F.lit("")))), r"\s+"))
    measured = words.withColumns({"tokens": F.size("__words").cast("long"), "__same": F.xxhash64("__words")})
    points = saved(scaled.transform(counted.transform(measured)).drop("__words", "__counts"), "mix-documents")
    different = points.select("__same").distinct().limit(topics).count()
    if different < 2:
        return points.withColumn("topic", F.lit(0)).drop("__same", "__features")
    model = KMeans(k=different, seed=7, maxIter=10, featuresCol="__features", predictionCol="topic").fit(points.select("__features"))
    return model.transform(points).drop("__same", "__features")


def rake(cells: DataFrame, share: float, targets: Mapping[str, Mapping[str, float]], evenness: float, sweeps: int) -> DataFrame:
    """Add ``probability`` to cells (source, lang, topic, tokens) by iterative proportional fitting.

    Without a given target, a value's target share is its share of tokens raised to
    ``evenness`` (1 keeps the corpus as it is, 0 makes all values equal), rescaled to 1. No
    probability exceeds 1, so a value with too few tokens is kept whole and stays below its
    target. ``share`` is the part of all tokens to keep. The cells stay in Spark, as there may
    be many sources.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    wanted = {}
    for name in DIMENSIONS:
        marginal = cells.groupBy(name).agg(F.sum("tokens").alias("t"))
        if name in targets:
            given = F.create_map(*[F.lit(x) for pair in targets[name].items() for x in pair])
            weight: Column = F.coalesce(given[F.col(name).cast("string")], F.lit(0.0))
        else:
            weight = F.pow(F.col("t") / max(total, 1), evenness)
        raw = marginal.select(name, weight.alias("w"))
        scale = share * total / (raw.agg(F.sum("w")).first()[0] or 1.0)
        wanted[name] = saved(raw.select(F.col(name).alias("value"), (F.col("w") * scale).alias("goal")), "mix-targets")
    cells = cells.withColumn("probability", F.lit(float(share)))
    for _ in range(sweeps):
        for name in DIMENSIONS:
            now = cells.groupBy(F.col(name).alias("value")).agg(F.sum(F.col("tokens") * F.col("probability")).alias("now"))
            factor = now.join(wanted[name], now["value"].eqNullSafe(wanted[name]["value"]))
            factor = factor.select(now["value"].alias("value"), F.when(F.col("now") > 0, F.col("goal") / F.col("now")).otherwise(1.0).alias("factor"))
            cells = cells.join(factor, cells[name].eqNullSafe(factor["value"])).select(
                *DIMENSIONS, "tokens", F.least(F.lit(1.0), F.col("probability") * F.col("factor")).alias("probability")
            )
        cells = saved(cells, "mix-cells")
    return cells


def mix_sources(
    docs: DataFrame, share: float = 0.7, targets: Mapping[str, Mapping[str, float]] | None = None,
    evenness: float = 0.7, sweeps: int = 4,
) -> DataFrame:
    """Sample documents so that their tokens meet the targets; adds topic, tokens and probability.

    Columns of these names are replaced.

    A document stays if a uniform number drawn from its doc_id and text is below its cell's
    probability, so a rerun keeps the same documents and repeated rows share their fate.
    Null sources and languages are values of their own. An empty table stays empty.
    """
    placed = with_topics(docs)
    cells = saved(placed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    raked = rake(cells, share, targets or {}, evenness, sweeps).select(*[F.col(c).alias(f"__{c}") for c in DIMENSIONS], "probability")
    same = [placed[c].eqNullSafe(raked[f"__{c}"]) for c in DIMENSIONS]
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    mixed = placed.drop("probability").join(raked, same[0] & same[1] & same[2])
    return mixed.filter(drawn < F.col("probability")).drop(*[f"__{c}" for c in DIMENSIONS])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mix of evener sources, languages and topics keeps, with their probabilities."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mix_sources(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability")


def keep_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled to even out sources, languages and topics."""
    return filtered(docs, mix_sources, ["topic", "tokens", "probability"])
