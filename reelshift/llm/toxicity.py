"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon is learned from labelled documents: words and word stems that mark toxic text
and hardly occur elsewhere. It is kept as a trie. Every word of a text runs through the
trie together with a Levenshtein automaton, so misspelled terms are found without trying
each term. Each find is then weighed in its window of text: a quoted or reported term
counts less, one aimed at the reader more.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import TEXT_BYTES, filtered, fold, map_batches, read_table, saved

#: Insults that count even where no labelled document shows them.
BASE_TERMS = ("asshole", "bastard", "bitch", "idiot", "imbecile", "moron", "scumbag", "stupid")
END = "\n"  # marks a term that is a whole word; other terms are stems, which any ending may follow
MISSPELT = 0.65  # a misspelt term's share of the weight: one alone marks a text, unless quoted
WORDS = re.compile(r"[^\W_]+(?:[@$*!'’_-]+[^\W_]+)*")
OPENED = re.compile(r'["“„«][^"“”„«»\n]*$')
CLOSED = re.compile(r'^[^"“”„«»\n]*["“”»]')
REPORTED = re.compile(r"\b(?:said|says|called|calling|quote[ds]?|term|word|insults?|slurs?)\b", re.I)
ADDRESSED = re.compile(r"\b(?:you|your|you're|u|ur)\b", re.I)


@dataclass
class Lexicon:
    """Terms with the share of toxic documents among those that hold them, and innocent look-alikes."""

    weights: dict[str, float]
    innocent: frozenset[str] = frozenset()
    trie: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.weights:
            node = self.trie
            for char in term:
                node = node.setdefault(char, {})
            node[""] = term
        whole = [t[:-1] for t in self.weights if t[-1] == END and len(t) > 5]
        self.longest = max(map(len, whole), default=0)  # a term, its end mark, less one: one letter more than the term
        stems = [t for t in self.weights if t[-1] != END and len(t) >= 5]
        self.heads = {t[:3] for t in self.weights}
        self.middles = {t[3:5] for t in stems}
        self.tails = {t[-2:] for t in whole}

    def possible(self, word: str) -> bool:
        """Quick test: one edit leaves a term's first three characters as they are, or a whole word's last two and a stem's next two."""
        return word[:3] in self.heads or word[-2:] in self.tails or any(word[i : i + 2] in self.middles for i in (2, 3, 4))

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that a word is, starts with, or misspells by one edit, and the number of edits."""
        node, stem = self.trie, None
        for char in word + END:
            node = node.get(char)
            if node is None:
                break
            stem = node.get("", stem)
        if stem:
            return stem, 0
        if len(word) < 4 or (len(word) > self.longest and not self.middles) or word in self.innocent:
            return None
        # Each state of the automaton holds the edits to reach every position of the word.
        states = [(self.trie, "", list(range(len(word) + 1)))]
        while states:
            node, spelled, row = states.pop()
            if END in node and len(spelled) >= 5 and row[-1] <= 1:
                return spelled + END, row[-1]
            if "" in node and len(spelled) >= 5 and min(row) <= 1:  # a stem: any ending may follow
                return spelled, 1
            for char, below in node.items():
                if char in ("", END):
                    continue
                after = [row[0] + 1]
                for i, letter in enumerate(word):
                    after.append(min(after[i] + 1, row[i + 1] + 1, row[i] + (letter != char)))
                if min(after) <= 1:
                    states.append((below, spelled + char, after))
        return None


def stems(text: str, shortest: int = 4) -> set[str]:
    """Every word of a text of ``shortest`` characters or more, less one, and every start of one up to 40."""
    found = set(WORDS.findall(text.lower()))
    return {w[:n] for w in found for n in range(shortest, min(len(w), 40) + 1)} | {w + END for w in found if len(w) + 1 >= shortest}


def least_passage(text: str, words: int = 5) -> int:
    """The smallest hash of a text's passages of some words; copies with few changes mostly share it."""
    found = text.encode().lower().split()
    return min((zlib.crc32(b" ".join(found[i : i + words])) for i in range(max(1, len(found) - words + 1))))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, toxic_sample: int = 3000, clean_sample: int = 6000,
    precision: float = 0.9, chance: float = 1e-8,
) -> Lexicon:
    """Learn terms from a bounded, hash-ordered sample of labelled documents.

    A word or stem enters the lexicon if its documents are toxic with the given ``precision``
    and are too many for that to have happened with probability ``chance``. Near copies of a
    toxic document mostly share their least passage by hash and then count once, so its other
    words gather little evidence by being copied.
    Of a word and its starts only one stays: the one in the most toxic documents, less 20 times
    its clean ones, and the longest if equal.
    """
    draw = F.xxhash64("doc_id")
    labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = [labels.filter(F.col("toxic") == value).orderBy(draw, "doc_id").limit(n) for value, n in ((1, toxic_sample), (0, clean_sample))]
    sample = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))  # at most the two sample sizes
    drawn = docs.select("doc_id", "text").filter("text IS NOT NULL").join(sample, "doc_id").select("text", "toxic")

    def sign(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield batch | {"passage": [least_passage(text) for text in batch["text"]]}

    signed = map_batches(drawn, sign, "text string, toxic int, passage long")
    texts = saved(signed.dropDuplicates(["toxic", "passage"]), "toxicity-sample")
    n_toxic, n_all = texts.agg(F.sum("toxic"), F.count("*")).first()

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(stems(text))
        terms = list(found[0] | found[1])
        for at in range(0, len(terms), 50_000):
            part = terms[at : at + 50_000]
            yield {"term": part, "toxic": [found[1][t] for t in part], "clean": [found[0][t] for t in part]}

    weights = {t + END: 0.9 for t in BASE_TERMS}
    if n_toxic and n_toxic < n_all:
        least = max(3, math.ceil(math.log(chance) / math.log(n_toxic / n_all)))
        toxic, clean = F.sum("toxic"), F.sum("clean")
        counted = map_batches(texts.select("text", "toxic"), count, "term string, toxic long, clean long")
        counted = counted.groupBy("term").agg(toxic.alias("toxic"), clean.alias("clean"))
        marked = counted.filter((F.col("toxic") >= least) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("clean"))))
        surplus = F.col("toxic") - 20 * F.col("clean")  # a start shared with innocent words loses to the word itself
        for row in marked.filter(surplus > 0).orderBy(surplus.desc(), F.desc(F.length("term")), "term").collect():
            if not any(row.term.startswith(t) or t.startswith(row.term) for t in weights):
                weights[row.term] = (row.toxic + 1) / (row.toxic + row.clean + 2)
    lexicon = Lexicon(weights)

    def look_alikes(batches: Iterator[dict]) -> Iterator[dict]:
        found = set()
        for batch in batches:
            for text in batch["text"]:
                found.update(w for w in set(WORDS.findall(text.lower())) - found if lexicon.possible(w) and (hit := lexicon.find(w)) and hit[1])
        yield {"word": sorted(found)}

    # At most the words one edit away from a term.
    innocent = map_batches(texts.filter("toxic = 0").select("text"), look_alikes, "word string").distinct().collect()
    return Lexicon(weights, frozenset(r.word for r in innocent))


def toxicity(text: str, lexicon: Lexicon, memo: dict, window: int = 60) -> tuple[float, int]:
    """The chance that a text is toxic and the number of terms found in it."""
    lower = text.lower()
    hits = {}
    for word in set(WORDS.findall(lower)):
        if lexicon.possible(word):
            if word not in memo:
                if len(memo) > 500_000:
                    memo.clear()
                memo[word] = lexicon.find(word)
            if memo[word]:
                hits[word] = memo[word]
    if not hits:
        return 0.01, 0
    clear, found = 0.99, 0
    for match in WORDS.finditer(lower):
        if not (hit := hits.get(match.group())):
            continue
        found += 1
        weight = lexicon.weights[hit[0]] * (MISSPELT if hit[1] else 1)
        before, after = lower[max(0, match.start() - window) : match.start()], lower[match.end() : match.end() + window]
        if (OPENED.search(before) and CLOSED.search(after)) or REPORTED.search(before):
            weight *= 0.3
        elif ADDRESSED.search(before) or ADDRESSED.search(after):
            weight = 1 - (1 - weight) / 2
        clear *= 1 - weight
    return 1 - clear, found


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``n_terms`` to documents.

    Whole texts are scored. A null or empty text scores 0.01. Other columns pass through;
    columns already called like the new ones are replaced.
    """
    kept = docs.drop("score", "predicted", "n_terms")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        memo: dict = {}
        for batch in batches:
            rows = [toxicity(text or "", lexicon, memo) for text in batch["text"]]
            yield batch | {"score": [r[0] for r in rows], "predicted": [int(r[0] >= threshold) for r in rows], "n_terms": [r[1] for r in rows]}

    return map_batches(kept, score, f"{fields}, score double, predicted int, n_terms long", TEXT_BYTES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), lexicon)
    return scored.select("doc_id", "held_out", "score", "predicted", "n_terms")


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic; the others go."""
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"))
    return filtered(docs, lambda d: score_toxicity(d, lexicon).filter("predicted = 0"), ["score", "predicted", "n_terms"])
