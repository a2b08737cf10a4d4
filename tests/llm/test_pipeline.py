"""The whole pipeline over a small corpus with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reelshift.llm.common import saved

PARTS = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ur", "gef", "ein"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    make = lambda lang, n: " ".join("".join(draw.choices(PARTS[lang], k=3)) for _ in range(n))
    rows = [(i, make(lang, 80), lang, "hot" if i % 3 else "b") for i, lang in enumerate(["aa", "bb"] * 60)]
    rows = [(i, t + " blorptan " + make(lang, 5) if i % 5 == 0 else t, lang, s) for i, t, lang, s in rows]
    rows += [(500, rows[1][1], "bb", "b"), (3, make("bb", 80), "bb", None), (None, make("aa", 90), None, None)]
    rows += [(600, None, None, None), (601, "", "aa", "b"), (602, "½ ² 12", None, "b")]
    path = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, score int, tokens string, topic int, text_hash int, rejected int, predicted int"
    docs = [(*r, 100 + n, "-5", 7, n, 3, 4) for n, r in enumerate(rows)]
    spark.createDataFrame(docs, columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_rows_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    original, before = {tuple(r) for r in docs.collect()}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, before, folder), "test-stage")
        rows = [tuple(r) for r in after.collect()]
        assert after.columns == docs.columns and set(rows) <= original and len(rows) == len(set(rows)), name
        ids = [r[0] for r in rows]
        if name == "language identification":
            assert not {600, 601, 602} & set(ids) and len(ids) > 110
        if name == "toxicity":
            assert not any(i is not None and i % 5 == 0 and i < 120 for i in ids) and len(ids) > 90
        if name == "near copies":
            assert 500 not in ids and ids.count(3) == 2 and None in ids
        before = after


def test_the_pipeline_packs_what_it_keeps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert 0 < pieces.count() and pieces.filter("length > 1024 OR offset + length > 1024").isEmpty()
