"""Language identification by compression.

A text compresses best next to text of its own language. For each learned language, zstandard
gets a raw-content dictionary of sample text; a document belongs to the language whose
dictionary leaves it smallest. The margin is how much smaller than the runner-up, as a
share; a narrow margin means that no language stands out, and the document is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.llm.common import TEXT_BYTES, filtered, fold, map_batches, read_table

UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The lower-cased words of a text; digits, marks and layout say nothing about its language."""
    return NO_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_dictionaries(
    labelled: DataFrame, dictionary_bytes: int = 110_000, snippets: int = 600, snippet_chars: int = 400
) -> dict[str, bytes]:
    """Sample text of each language, at most ``dictionary_bytes`` each.

    The sample is bounded: ``snippets`` random stretches of ``snippet_chars`` characters per
    language, from random documents with a language and a text. Random by a hash of the
    row, so the same table always gives the same dictionaries. The row limit per language
    applies before the shuffle and again in parts of a language, so a language with most of the
    rows is no burden to one task.
    """
    pick = F.xxhash64("text", F.lit("sample"))
    start = F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.length("text") - snippet_chars, F.lit(1)))
    drawn = (
        labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", pick.alias("pick"), F.col("text").substr(start.cast("int") + 1, F.lit(snippet_chars)).alias("snippet"))
        .withColumn("part", F.pmod("pick", F.lit(64)))
    )
    # Ranked in 64 parts first: a language's final ranking then meets at most 64 * snippets rows.
    for groups in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy("pick", "snippet"))
        drawn = drawn.withColumn("n", rank).filter(F.col("n") <= snippets)
    found: dict[str, list[bytes]] = {}
    for row in drawn.orderBy("lang", "n").collect():
        if sample := letters(row.snippet):
            found.setdefault(row.lang, []).append(sample)
    return {lang: b" ".join(parts)[-dictionary_bytes:] for lang, parts in found.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005, level: int = 6, block: int = 16_384
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to documents.

    Whole texts are compressed, in blocks so that the dictionary stays in reach throughout a
    long one. ``score`` is the margin, 0 to 1. A text that is null or has no letter is
    ``und`` with score 0 and rejected. Equal sizes go to the first language by name. With no
    dictionary every text is ``und``. Other columns pass through; columns already called
    like the new ones are replaced.
    """
    out = ["lang_pred", "score", "rejected"]
    kept = docs.drop(*out)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def identify(batches: Iterator[dict]) -> Iterator[dict]:
        import zstandard

        compressors = [
            (lang, zstandard.ZstdCompressor(
                level=level,
                dict_data=zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False, write_checksum=False, write_dict_id=False,
            ).compress)
            for lang, sample in sorted(dictionaries.items())
        ]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if not compressors or not any(c.isalpha() for c in text or ""):
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                data = letters(text)
                parts = [data[i : i + block] for i in range(0, len(data), block)]
                sizes = sorted((sum(len(compress(p)) for p in parts), lang) for lang, compress in compressors)
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], margin, margin < min_margin))
            yield batch | {name: [r[i] for r in rows] for i, name in enumerate(out)}

    return map_batches(kept, identify, f"{fields}, lang_pred string, score double, rejected boolean", TEXT_BYTES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    found = identify_language(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language stands out; the others go."""
    dictionaries = learn_dictionaries(docs)
    return filtered(docs, lambda d: identify_language(d, dictionaries).filter("NOT rejected"), ["lang_pred", "score", "rejected"])
