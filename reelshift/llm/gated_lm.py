"""Score documents with a gated recurrent language model.

A word's probability has two factors: that of its class, and that of the word within the
class. The most frequent words have classes of their own, in which the network also predicts
the word. All other words fall into classes by their ending, in which corpus counts decide,
with one share left for words never seen. So every text has a proper probability. Both the
counts and the network learn from the whole corpus.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import fold, map_batches, read_table, saved

FREQUENT, PER_CLASS, ENDINGS = 4096, 64, 64
CLASSES = FREQUENT // PER_CLASS + ENDINGS
START = FREQUENT + ENDINGS  # what precedes a text
END = ""  # the token that ends a text; no word is empty
ROUNDS = 4  # how often the weights of all training tasks are averaged
AT_ONCE = 16 << 20  # bytes of text that a worker splits and scores at once
BLOCK = 2048  # rows whose class probabilities stay in a processor's cache
SAFE = 60.0  # exponentials of numbers up to this size neither overflow nor vanish in float32


def split_words(texts: list[str | None]) -> pa.ListArray:
    """Lower-cased (A-Z) words between white space, then the end, of each text."""
    bare = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(pa.array(texts, pa.string()), "")))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(bare, ""), "", pc.binary_join_element_wise(bare, " ", "")))


def words(text: str | None) -> list[str]:
    """The tokens of one text."""
    return split_words([text])[0].as_py()


def distinct_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, every token's place among them, and the number of tokens of each text."""
    found = split_words(texts)
    coded = found.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.diff(found.offsets.to_numpy())


def endings(found: pa.Array) -> np.ndarray:
    """The classes of rarer words: a hash of their last two characters."""
    last = pc.utf8_slice_codeunits(found, start=-2).dictionary_encode()
    kinds = [zlib.crc32(end.encode()) % ENDINGS for end in last.dictionary.to_pylist()]
    return np.array(kinds, np.int64)[last.indices.to_numpy()]


def number(found: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's rank in ``known``, most frequent first (-1: not there), and its token: the rank if frequent, else its class."""
    rank = pc.fill_null(pc.index_in(found, known), -1).to_numpy()
    return rank, np.where((rank >= 0) & (rank < FREQUENT), rank, FREQUENT + endings(found))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function; overwrites ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def choose(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, picked: np.ndarray, learn: bool, small: bool):
    """Log-probability of each row's picked column; with ``learn`` also the gradients of states, weights and bias.

    ``small`` promises logits within ``SAFE``, which need no shift before the exponential.
    """
    chance = h @ weights
    chance += bias
    if not small:
        chance -= chance.max(1, keepdims=True)
    rows = np.arange(len(picked))
    log_p = chance[rows, picked]
    np.exp(chance, out=chance)
    total = chance @ np.ones(chance.shape[1], chance.dtype)
    log_p -= np.log(total)
    if not learn:
        return log_p, None
    chance[rows, picked] -= total
    share = 1 / total  # scales the narrow factors instead of the wide one
    return log_p, (chance @ weights.T * share[:, None], (h * share[:, None]).T @ chance, share @ chance)


@dataclass
class GatedNetwork:
    """Weights of the network; every array is float32."""

    inputs: np.ndarray  # per token: what it adds to the update gate, reset gate and candidate
    gates: np.ndarray
    candidate: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def fresh(cls, size: int, class_mass: np.ndarray, word_counts: np.ndarray, seed: int = 1) -> GatedNetwork:
        """Small random weights; biases start at the corpus frequencies."""
        draw = np.random.default_rng(seed).standard_normal
        shapes = [(START + 1, 3 * size), (size, 2 * size), (size, size), (size, CLASSES), None, (FREQUENT, size), None]
        arrays = [draw(s) * (0.3 if s[0] == size else 0.1) if s else None for s in shapes]
        arrays[4], arrays[6] = np.log(class_mass / class_mass.sum()), np.log(word_counts)
        return cls(*[a.astype(np.float32) for a in arrays])

    def arrays(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def step(self, x: np.ndarray, h: np.ndarray):
        """One token for every lane: the new state, and what its gradient needs."""
        size = h.shape[1]
        given = self.inputs.take(x, 0)
        gate = h @ self.gates
        gate += given[:, : 2 * size]
        sigmoid(gate)
        update, reset = gate[:, :size], gate[:, size:]
        new = (reset * h) @ self.candidate
        new += given[:, 2 * size :]
        np.tanh(new, out=new)
        after = new - h
        after *= update
        after += h
        return after, (x, h, update, reset, new)

    def predict(self, h: np.ndarray, y: np.ndarray, learn: bool = False):
        """Natural-log probability of each target class and frequent word; with ``learn`` also the gradients."""
        kind = np.where(y < FREQUENT, y // PER_CLASS, y - FREQUENT + FREQUENT // PER_CLASS)
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        h, y, kind = h.take(order, 0), y[order], kind[order]
        reach = np.abs(h).max(initial=0)
        small = reach * np.abs(self.to_class).sum(0).max() + np.abs(self.class_bias).max() < SAFE
        log_p, to_state = np.empty(len(y), h.dtype), np.empty_like(h)
        grads = [np.zeros_like(a) for a in (self.to_class, self.class_bias, self.to_word, self.word_bias)] if learn else []
        for low in range(0, len(y), BLOCK):
            part = slice(low, low + BLOCK)
            log_p[part], found = choose(h[part], self.to_class, self.class_bias, kind[part], learn, small)
            if learn:
                to_state[part] = found[0]
                grads[0] += found[1]
                grads[1] += found[2]
        small = reach * np.abs(self.to_word).sum(1).max() + np.abs(self.word_bias).max() < SAFE
        edges = np.searchsorted(kind, np.arange(FREQUENT // PER_CLASS + 1)).tolist()
        for c, (low, high) in enumerate(zip(edges, edges[1:])):
            if low == high:
                continue
            part, own = slice(low, high), slice(c * PER_CLASS, (c + 1) * PER_CLASS)
            within, found = choose(h[part], self.to_word[own].T, self.word_bias[own], y[part] - own.start, learn, small)
            log_p[part] += within
            if learn:
                to_state[part] += found[0]
                grads[2][own], grads[3][own] = found[1].T, found[2]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return log_p[back], [to_state.take(back, 0), *grads] if learn else None


def lay_out(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal texts to lanes of about equal length, longest lane first: (tokens, text numbers), -1 where a lane has ended."""
    load = [(0, lane) for lane in range(min(lanes, len(texts)))]
    dealt: list[list[int]] = [[] for _ in load]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = load[0]
        dealt[lane].append(i)
        heapq.heapreplace(load, (length + len(texts[i]), lane))
    dealt.sort(key=lambda lane: -sum(len(texts[i]) for i in lane))
    steps = sum(len(texts[i]) for i in dealt[0])
    tokens, owner = np.full((steps, len(dealt)), -1, np.int32), np.full((steps, len(dealt)), -1, np.int32)
    for lane, own in enumerate(dealt):
        line = np.concatenate([texts[i] for i in own])
        tokens[: len(line), lane] = line
        owner[: len(line), lane] = np.repeat(own, [len(texts[i]) for i in own])
    return tokens, owner


def windows(net: GatedNetwork, tokens: np.ndarray, owner: np.ndarray, length: int, rows: int = 0):
    """Run the network window by window, the state carried over, and reset where a text starts.

    Windows have ``length`` steps, or more where so few lanes still run that these hold fewer than ``rows`` tokens.
    Yields per window its first step, the lanes still running, the targets, states and steps' details.
    """
    h = np.zeros((tokens.shape[1], net.candidate.shape[0]), np.float32)
    running = (tokens >= 0).sum(1)
    end = 0
    while end < len(tokens):
        at, states, details = end, [], []
        end = min(at + max(length, rows // running[at]), len(tokens))
        same = np.zeros((end - at, len(h)), bool)  # whether a lane goes on with the text of the step before
        given = np.full(same.shape, START)
        first = 0 if at else 1
        np.equal(owner[at + first : end, : len(h)], owner[at + first - 1 : end - 1, : len(h)], out=same[first:])
        np.copyto(given[first:], tokens[at + first - 1 : end - 1, : len(h)], where=same[first:])
        keep = same.astype(np.float32)
        for t, n in enumerate(running[at:end]):
            h, detail = net.step(given[t, :n], h[:n] * keep[t, :n, None])
            states.append(h)
            details.append((keep[t, :n], *detail))
        yield at, running[at:end], states, details


def no_past(net: GatedNetwork) -> list[np.ndarray]:
    """Adagrad's squared gradients before any training."""
    return [np.full_like(a, 1e-3) for a in net.arrays()]


def train(
    net: GatedNetwork, texts: list[np.ndarray], lanes: int | None = None, length: int = 24, rate: float = 0.08,
    past: list[np.ndarray] | None = None, stretch: int = 480,
) -> None:
    """Truncated backpropagation through windows of ``length`` tokens, with Adagrad.

    Every token is learned. Texts are cut into stretches of ``stretch`` tokens, so that a very long
    one does not run on alone. As many stretches run side by side as leave at least 200 updates
    of the weights, 48 to 512, unless ``lanes`` says how many. ``past`` holds the squared
    gradients of earlier training and is added to.
    """
    texts = [text[at : at + stretch] for text in texts for at in range(0, len(text), stretch)]
    lanes = lanes or min(512, max(48, sum(map(len, texts)) // (200 * length)))
    tokens, owner = lay_out(texts, lanes)
    past = past or no_past(net)
    for at, running, states, details in windows(net, tokens, owner, length):
        targets = np.concatenate([tokens[at + i, :n] for i, n in enumerate(running)])
        _, (to_state, *out) = net.predict(np.concatenate(states), targets, learn=True)
        keep, given, h, update, reset, new = map(np.concatenate, zip(*details))
        size, stay = h.shape[1], 1 - update
        by_new, by_update, by_reset = update * (1 - new * new), (new - h) * update * stay, h * reset * (1 - reset)
        changes, dh, high = np.empty((len(h), 3 * size), new.dtype), to_state[:0], len(h)
        for n in running[::-1]:
            part, high = slice(high - n, high), high - n
            to_state[part][: len(dh)] += dh
            dh, own = to_state[part], changes[part]
            np.multiply(dh, by_new[part], out=own[:, 2 * size :])
            back = own[:, 2 * size :] @ net.candidate.T
            np.multiply(dh, by_update[part], out=own[:, :size])
            np.multiply(back, by_reset[part], out=own[:, size : 2 * size])
            back *= reset[part]
            back += dh * stay[part]
            back += own[:, : 2 * size] @ net.gates.T
            back *= keep[part, None]
            dh = back
        gates, candidate = h.T @ changes[:, : 2 * size], (reset * h).T @ changes[:, 2 * size :]
        order = np.argsort(given.astype(np.uint16), kind="stable")  # short numbers sort faster
        found, starts = np.unique(given[order], return_index=True)
        inputs = np.add.reduceat(changes.take(order, 0), starts)
        touched = [found] + [slice(None)] * (len(past) - 1)  # only the tokens met have input gradients
        for weight, seen, at, grad in zip(net.arrays(), past, touched, [inputs, gates, candidate, *out]):
            grad = np.clip(grad / len(targets) * 20, -1, 1)
            seen[at] += grad * grad
            weight[at] -= rate * grad / np.sqrt(seen[at])


def log_likelihoods(net: GatedNetwork, texts: list[np.ndarray], lanes: int = 512, length: int = 32) -> np.ndarray:
    """Natural-log probability of each whole text's classes and frequent words."""
    result = np.zeros(len(texts))
    if texts:
        tokens, owner = lay_out(texts, lanes)
        for at, running, states, _ in windows(net, tokens, owner, length, rows=16_384):
            pick = lambda a: np.concatenate([a[at + i, :n] for i, n in enumerate(running)])
            log_p, _ = net.predict(np.concatenate(states), pick(tokens))
            result += np.bincount(pick(owner), log_p, len(texts))
    return result


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over whole texts, summed in each task before the shuffle."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found, place, _ = distinct_words(batch["text"])
            yield {"word": found, "n": np.bincount(place, minlength=len(found))}

    return map_batches(texts.select("text"), run, "word string, n long", AT_ONCE).groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """The most frequent words, at most ``most``: all that occur more often than some number, which is never split."""
    left, least = most, None
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).collect():
        left -= row.words
        if left < 0:
            break
        least = row.n
    found = [] if least is None else counts.filter(F.col("n") >= least).collect()
    return sorted(((r.word, r.n) for r in found), key=lambda r: (-r[1], r[0]))


def train_on_all(net: GatedNetwork, lines: DataFrame, trainers: int, rounds: int = ROUNDS, pieces: int = 64, at_once: int = 256) -> tuple[GatedNetwork, int]:
    """The network after learning from every row of ``lines`` (draw, tokens) once, and the number of tokens learned.

    Each round deals its share of the texts to ``trainers`` tasks, which all start from the
    same weights; the next round starts from their average. Models are averaged piece by
    piece, at most about ``at_once`` of them in a task, so the driver receives one model.
    """
    context, learned = lines.sparkSession.sparkContext, 0
    state = net.arrays() + no_past(net)
    ends = np.cumsum([a.size for a in state])[:-1]
    fields = "piece int, trainer int, tokens long, weights binary"

    def average(models: pd.DataFrame) -> pd.DataFrame:
        tokens = int(models["tokens"].sum())
        mean = sum(np.frombuffer(w, np.float32) * np.float32(n / tokens) for w, n in zip(models["weights"], models["tokens"]))
        return pd.DataFrame({"piece": models["piece"][:1], "trainer": models["trainer"][:1], "tokens": tokens, "weights": [mean.tobytes()]})

    for number in range(rounds):
        shared = context.broadcast(state)

        def learn(dealt: pd.DataFrame) -> pd.DataFrame:
            texts = [np.frombuffer(line, np.uint16).astype(np.int32) for line in dealt.sort_values("draw")["tokens"]]
            arrays = [a.copy() for a in shared.value]
            half = len(arrays) // 2
            train(GatedNetwork(*arrays[:half]), texts, past=arrays[half:])
            parts = np.array_split(np.concatenate([a.ravel() for a in arrays]), pieces)
            return pd.DataFrame({
                "piece": range(pieces), "trainer": dealt["trainer"].iloc[0], "tokens": sum(map(len, texts)), "weights": [part.tobytes() for part in parts],
            })

        own = F.pmod(F.xxhash64("draw"), F.lit(trainers)).cast("int")
        dealt = lines.filter(F.pmod("draw", F.lit(rounds)) == number).withColumn("trainer", own)
        dealt = dealt.repartitionByRange(trainers, "trainer")  # by range, so that each task has one trainer
        models, left = dealt.groupBy("trainer").applyInPandas(learn, fields), trainers
        while True:
            left = math.ceil(left / at_once)
            models = models.withColumn("trainer", F.pmod("trainer", F.lit(left))).groupBy("piece", "trainer").applyInPandas(average, fields)
            if left == 1:
                break
        if found := sorted(models.collect(), key=lambda r: r.piece):
            flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in found])
            state = [part.reshape(a.shape) for part, a in zip(np.split(flat, ends), state)]
            learned += found[0].tokens
    return GatedNetwork(*state[: len(state) // 2]), learned


def score_texts(docs: DataFrame, training: DataFrame, size: int = 16, trainers: int = 8, share: int = 4_000_000, known: int = 100_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    Counts and network learn from all of ``training``, the network in at least ``trainers``
    tasks at a time and in more where each would get over ``share`` tokens. The ``known``
    most frequent words are sent to all tasks; the counts of rarer ones are joined. Scores
    are log10 probabilities; ``base_score`` is that of add-one word frequencies. Null texts
    count as empty; with no training documents every word is unseen. Repeated rows are scored
    and learned one by one, other columns are ignored, and no documents give no rows.
    """
    counts = saved(count_words(training), "word-counts")
    top = most_frequent(counts, known)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast((pa.array([w for w, _ in top], pa.string()), np.log10([n + 1.0 for _, n in top] + [1.0])))

    def weigh(batches: Iterator[dict]) -> Iterator[dict]:
        mass = np.zeros(ENDINGS, np.int64)
        for batch in batches:
            _, token = number(pa.array(batch["word"], pa.string()), shared.value[0][:FREQUENT])
            rarer = token >= FREQUENT
            np.add.at(mass, token[rarer] - FREQUENT, np.array(batch["n"], np.int64)[rarer] + 1)
        yield {"ending": list(range(ENDINGS)), "mass": mass.tolist()}

    rare = np.ones(ENDINGS)  # each class keeps one share for words never seen
    for row in map_batches(counts, weigh, "ending int, mass long").groupBy("ending").agg(F.sum("mass").alias("mass")).collect():
        rare[row.ending] += row.mass
    word_counts = np.array([n + 1.0 for _, n in top[:FREQUENT]] + [1e-6] * (FREQUENT - len(top[:FREQUENT])))
    start = GatedNetwork.fresh(size, np.concatenate([word_counts.reshape(-1, PER_CLASS).sum(1), rare]), word_counts)

    def number_words(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found, place, lengths = distinct_words(batch["text"])
            _, token = number(found, shared.value[0][:FREQUENT])
            lines = np.split(token.astype(np.uint16)[place], np.cumsum(lengths)[:-1])
            yield {"draw": batch["draw"], "tokens": [line.tobytes() for line in lines[: len(lengths)]]}

    drawn = training.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    lines = saved(map_batches(drawn, number_words, "draw long, tokens binary", AT_ONCE), "lm-lines")
    net, _ = train_on_all(start, lines, max(trainers, math.ceil(total / ROUNDS / share)))
    model = docs.sparkSession.sparkContext.broadcast(net.arrays())
    log_rare = np.log10(rare)

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        net, (known_words, log_known) = GatedNetwork(*model.value), shared.value
        for batch in batches:
            found, place, lengths = distinct_words(batch["text"])
            rank, token = number(found, known_words)
            texts, kinds = len(lengths), len(found)
            owner = np.repeat(np.arange(texts), lengths)
            by_count = log_known[rank]  # its last value, 0, stands for words not known here
            fixed = np.where(token < FREQUENT, 0.0, by_count - log_rare[np.maximum(token - FREQUENT, 0)])
            scores = log_likelihoods(net, np.split(token[place], np.cumsum(lengths)[:-1])[:texts]) / np.log(10)
            left = np.flatnonzero(rank[place] < 0)
            pairs, times = np.unique(owner[left] * kinds + place[left], return_counts=True)
            unsure = pa.StructArray.from_arrays([found.take(pa.array(pairs % max(kinds, 1))), pa.array(times)], ["word", "times"])
            starts = np.searchsorted(pairs, np.arange(texts + 1) * kinds)
            yield {
                "doc_id": batch["doc_id"], "row": batch["row"], "n_tokens": lengths.astype(np.int64),
                "n_known": lengths - np.bincount(owner[left], minlength=texts), "base": np.bincount(owner, by_count[place], texts),
                "score": scores + np.bincount(owner, fixed[place], texts), "rare": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), unsure),
            }

    fields = "doc_id long, row long, n_tokens long, n_known long, base double, score double, rare array<struct<word: string, times: long>>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    scored = saved(map_batches(texts, score, fields, AT_ONCE), "lm-scores")
    met = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(counts, "word")
    added = met.groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    gain, every = F.coalesce("gain", F.lit(0.0)), float(np.log10(total + kinds + 1))
    return scored.drop("rare").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + gain - F.col("n_tokens") * every).alias("base_score"), (F.col("score") + gain).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of every document under a model of six of seven folds of them."""
    docs, held_out = read_table(spark, folder, "documents"), F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
