"""Clean a corpus and pack it for training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns what it keeps, with the columns
of ``documents``; the last returns packed sequences. Between stages the documents are
written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelshift.llm.common import read_table, saved
from reelshift.llm.language_id import keep_identified
from reelshift.llm.mixing import keep_mix
from reelshift.llm.packing import pack_sequences
from reelshift.llm.simhash import keep_one_per_group
from reelshift.llm.toxicity import keep_clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of at most 1024 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("language identification", keep_identified),
    ("toxicity", keep_clean),
    ("near copies", keep_one_per_group),
    ("source mix", keep_mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
