"""The corpus operators against brute force, held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelshift.llm import embedding_dedup, gated_lm, language_id, mixing, simhash, topk_search, toxicity, url_trust
from reelshift.llm.common import linked_groups, map_batches

DOCS = "doc_id long, text string, lang string, source string"


def groups(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_linked_groups_match_union_find(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(20)] + [(draw.randrange(25, 60), draw.randrange(25, 60)) for _ in range(25)] + [(70, i) for i in range(71, 80)]
    links += [(5, 5), (1, 0)]
    found = linked_groups(spark.range(80).toDF("node"), spark.createDataFrame(links, "a long, b long"))
    assert [r.root for r in found.orderBy("node").collect()] == groups(80, links)


def test_workers_meet_long_texts_a_few_at_a_time(spark):
    texts = [None, "", "x" * 3000] + ["y" * 400] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)

    def measure(batches):
        for batch in batches:
            yield batch | {"together": [sum(len(t or "") for t in batch["text"])] * len(batch["text"])}

    found = map_batches(docs, measure, "doc_id long, text string, together long", most_bytes=2000).collect()
    assert [(r.doc_id, r.text) for r in found] == list(enumerate(texts))
    assert max(r.together for r in found) < 6000 < sum(len(t or "") for t in texts)
    assert map_batches(docs.limit(0), measure, "doc_id long, text string, together long", most_bytes=2000).count() == 0


def test_close_fingerprints_are_all_found_once(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(150)} | {0}
    for value in list(prints):
        for bits in (1, 3, 4, 5):
            for bit in draw.sample(range(64), bits):
                value ^= 1 << bit
            prints.add(value)
    signed = [v - ((v >> 63) << 64) for v in prints]
    table = spark.createDataFrame([(v,) for v in signed], "simhash long")
    for distance, long_keys in ((4, None), (4, True), (3, True), (1, True)):
        found = simhash.close_pairs(table, distance, long_keys).collect()
        expected = sorted((min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
        assert sorted(map(tuple, found)) == expected


def test_keys_of_fingerprints_are_never_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("simhash"))  # Spark knows how small this table is
    for long_keys in (False, True):
        plan = simhash.close_pairs(prints, long_keys=long_keys)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_nulls_and_empty_texts(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (1, text.upper()), (9, None), (8, " \n"), (5, "other words entirely here now"), (5, "other words entirely here now"), (None, text)]
    docs = spark.createDataFrame([(*r, "en", None) for r in rows], DOCS)
    found = Counter((r.doc_id, r.component_id) for r in simhash.group_near_copies(docs).collect())
    assert found == Counter([(3, 1), (1, 1), (9, 8), (8, 8), (5, 5), (5, 5), (None, 1)])
    kept = simhash.keep_one_per_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 5, 8]
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_fingerprints_count_every_bit(spark):
    from xxhash import xxh64_intdigest

    text = "One two  three\nfour five two three four five É" + " six" * 9
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 4) % (1 << 64) == expected


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(50)) for w in "ab")
    rows = [(5, a, 1), (3, a, 2), (5, b, 3), (5, b, 3), (None, "c", 4), (None, "c", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, text_hash int")
    kept = [tuple(r) for r in simhash.keep_one_per_group(spark, docs, "").collect()]
    assert len(kept) == 3 and {r[:2] for r in kept} == {(3, a), (5, b), (None, "c")} and (3, a, 2) in kept


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ur", "gef", "ein"]}
    make = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    learned = spark.createDataFrame([(i, make(lang, 60), lang, None) for i, lang in enumerate(["aa", "bb"] * 40)], DOCS)
    dictionaries = language_id.learn_dictionaries(learned)
    tested = [(i, make(lang, 12), lang, None) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa", None), (91, "12 34 !", None, None), (92, "½ ²", None, None)]
    rows = language_id.identify_language(spark.createDataFrame(tested, DOCS), dictionaries).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in rows)
    assert [r.doc_id for r in rows if r.rejected] == [90, 91, 92]


def test_toxic_words_misspelling_and_quotation(spark):
    # Made-up insults and texts, for this test only.
    draw = random.Random(2)
    filler = ["river", "stone", "cloud", "market", "paper", "window", "garden", "silver", "letter", "button"]
    make = lambda bad: " ".join([*draw.choices(filler, k=30), *(["blorptan"] * bad), *draw.choices(filler, k=30)])
    docs = spark.createDataFrame([(i, make(i % 4 == 0), "en", None) for i in range(200)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert "blorptan\n" in lexicon.weights and not any(w in t for t in lexicon.weights for w in filler)
    score = lambda text: toxicity.toxicity(text, lexicon, {})[0]
    assert score("a blorptan") > 0.5 > score('they wrote "blorptan" in the paper') > score("a river")
    assert score("you blorptam") > 0.5 and score("") == score("clean") < 0.5
    assert lexicon.find("blorpan") == ("blorptan\n", 1) and lexicon.find("blorp") is None


def test_a_long_word_is_learned_whole(spark):
    # A made-up insult, for this test only.
    word = "z" * 30 + "blorptan" * 4
    docs = spark.createDataFrame([(i, f"stone{i} {word if i % 4 == 0 else word[:45]} river{i} a b c", "en", None) for i in range(200)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert word + toxicity.END in toxicity.learn_lexicon(docs, labels).weights


def test_one_misspelt_term_marks_a_text(spark):
    # Made-up insults, for this test only.
    lexicon = toxicity.Lexicon({"blorptan\n": 0.9, "grumfel": 0.8}, frozenset({"grumfol"}))
    score = lambda text: toxicity.toxicity(text, lexicon, {})[0]
    assert all(score(f"a {word} by the river") >= 0.5 for word in ("blorptam", "grumfelish", "grumfle", "gumfels", "grrumfels", "krumfelish"))
    assert score('they wrote "blorptam" in the paper') < 0.5 and score("a grumfol by the river") < 0.5


def test_top_k_is_exact_with_ties(spark):
    draw = np.random.default_rng(4)
    data = draw.integers(-6, 7, (300, 5)).astype(float) / 7
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [math.nan] * 5), (902, [None] * 5)]
    vectors = topk_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk_search.search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), batch=4, block=64).collect()
    whole = np.floor(data * 1024).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_k_of_repeated_ids_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 5), (0, [1.0, 0.0], 6), (1, [0.5, 0.0], 7), (1, [0.5, 0.0], 7), (2, [0.25, 0.5], 8)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>, score int")
    whole = topk_search.quantised(vectors)
    found = topk_search.search_top_k(whole, whole.filter("vec_id = 2"), k=3)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 0, 262144), (2, 2, 0, 262144), (2, 3, 1, 131072)]
    assert topk_search.search_top_k(whole, whole.limit(0)).isEmpty() and topk_search.search_top_k(whole.limit(0), whole).isEmpty()


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((6, 32))
    data = np.vstack([c + 0.12 * draw.standard_normal((40, 32)) for c in centres] + [np.repeat(centres[:1], 30, 0)])
    labels = [i % 2 for i in range(len(data))]
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(data, labels))] + [(900, None, 1), (901, [0.0] * 32, 1), (902, data[0].tolist(), None)]
    found = {r.vec_id: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile=16).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.equal.outer(labels, labels))
    np.fill_diagonal(linked, False)
    roots = groups(len(data), list(zip(*map(list, np.nonzero(linked)))))
    got = np.array([found[i].n_links for i in range(len(data))])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.99 * linked.sum() > 0
    assert np.mean([found[i].component_id == roots[i] for i in range(len(data))]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902))


def test_url_rules_and_odd_urls(spark):
    urls = ["http://A.Example.net/en/x?y", "https://b.net", "x://example.com/de/1#a", "http://org/fr/", "http://notnet/en/", None, "nothing", "http://q.example.com/en/"]
    pages = spark.createDataFrame([(i, u, '<a href="http://b.net/x">' if i == 7 else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in url_trust.judge_urls(pages).collect()}
    assert rows == {
        0: ("a.example.net", "/en/x", "example.net/en/"), 1: ("b.net", "", None), 2: ("example.com", "/de/1", "example.com/de/"),
        3: ("org", "/fr/", "org/fr/"), 4: ("notnet", "/en/", None), 5: ("", "", None), 6: ("", "", None), 7: ("q.example.com", "/en/", None),
    }


def test_hosts_that_link_only_to_blocked_hosts_are_blocked(spark):
    # Made-up hosts: one links to a blocked host, 20 to the same 20 blocked hosts, one mostly elsewhere.
    link = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    bad = [f"bad{i}.net" for i in range(20)]
    rows = [("alone.info", link("single.net")), ("single.net", None), *[(h, None) for h in bad], *[(f"farm{i}.info", link(*bad)) for i in range(20)]]
    rows += [("mixed.info", link("bad0.net", "a.info", "b.info", "c.info")), ("a.info", None)]
    pages = spark.createDataFrame([(i, f"http://{h}/", html) for i, (h, html) in enumerate(rows)], "page_id long, url string, html string")
    verdicts = {r.host: r.verdict for r in url_trust.judge_urls(pages).collect()}
    assert {h for h, v in verdicts.items() if v == "allow"} == {"mixed.info", "a.info"}


def test_links_to_blocked_hosts_without_pages_count(spark):
    # Made-up pages; none of the linked hosts has a page of its own.
    links = {"a.info": "http://unseen.net/x", "b.info": "//example.com/de/1", "c.info": "http://example.org/en/"}
    pages = spark.createDataFrame([(i, f"http://{h}/", f'<a href="{u}">') for i, (h, u) in enumerate(links.items())], "page_id long, url string, html string")
    assert {r.host: r.verdict for r in url_trust.judge_urls(pages).collect()} == {"a.info": "block", "b.info": "block", "c.info": "allow"}


def test_raking_meets_its_targets(spark):
    cells = [(s, lang, t, 100 + 400 * (s == "a")) for s in "abc" for lang in ("en", None) for t in (0, 1)]
    df = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    even = {"source": {"a": 1.0, "b": 1.0, "c": 1.0}}
    rows = mixing.rake(df, 0.4, even, 1.0, 4).collect()
    kept = Counter()
    for r in rows:
        kept[r.source] += r.tokens * r.probability
    assert all(v == pytest.approx(0.4 * 2800 / 3, rel=0.01) for v in kept.values())


def test_raking_matches_plain_fitting(spark):
    draw = random.Random(8)
    cells = {(s, lang, t): draw.randrange(50, 900) for s in "abc" for lang in ("en", "de") for t in (0, 1)}
    df = spark.createDataFrame([(*k, v) for k, v in cells.items()], "source string, lang string, topic int, tokens long")
    targets = {"source": {"a": 2.0, "b": 1.0, "c": 1.0}, "lang": {"en": 1.0, "de": 3.0}}
    found = {tuple(r)[:3]: r.probability for r in mixing.rake(df, 0.3, targets, 1.0, 3).collect()}
    total, chance = sum(cells.values()), dict.fromkeys(cells, 0.3)
    for _ in range(3):
        for place, name in enumerate(mixing.DIMENSIONS):
            share = lambda v: targets[name][v] if name in targets else sum(n for k, n in cells.items() if k[place] == v)
            values = {k[place] for k in cells}
            for v in values:
                goal = 0.3 * total * share(v) / sum(map(share, values))
                factor = goal / sum(n * chance[k] for k, n in cells.items() if k[place] == v)
                chance.update({k: min(1.0, chance[k] * factor) for k in cells if k[place] == v})
    assert found == pytest.approx(chance, rel=1e-6)


def test_tiny_and_empty_tables_are_mixed(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x"), (2, "a b", None, None), (3, None, "en", "x")], DOCS)
    assert {r.doc_id for r in mixing.mix_sources(docs, share=1.0, evenness=1.0).collect()} == {1, 2, 3}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_language_model_is_a_distribution_and_its_gradient_is_right():
    draw = np.random.default_rng(0)
    net = gated_lm.GatedNetwork.fresh(4, np.ones(gated_lm.CLASSES), draw.integers(1, 9, gated_lm.FREQUENT))
    h = draw.standard_normal((1, 4)).astype(np.float32)
    every = np.arange(gated_lm.START)
    log_p, _ = net.predict(np.repeat(h, len(every), 0), every)
    assert np.exp(log_p).sum() == pytest.approx(1, abs=1e-3)
    texts = [draw.integers(0, 40, n) for n in (30, 5, 12, 1)] * 30
    before = gated_lm.log_likelihoods(net, texts)
    assert gated_lm.log_likelihoods(net, texts[:1], length=7)[0] == pytest.approx(before[0], rel=1e-4)
    gated_lm.train(net, texts, lanes=8)
    assert gated_lm.log_likelihoods(net, texts).sum() > before.sum()


def test_prediction_gradients_match_finite_differences():
    draw = np.random.default_rng(3)
    net = gated_lm.GatedNetwork.fresh(4, np.ones(gated_lm.CLASSES), np.ones(gated_lm.FREQUENT))
    for name, value in vars(net).items():
        setattr(net, name, value.astype(np.float64))
    h, y = draw.standard_normal((6, 4)), np.array([0, 5, 70, 70, gated_lm.FREQUENT + 3, 4000])
    _, grads = net.predict(h, y, learn=True)
    for array, grad in zip([h, net.to_class, net.class_bias, net.to_word, net.word_bias], grads):
        for at in [tuple(draw.integers(0, n) for n in array.shape) for _ in range(5)] + [tuple(int(i[0]) for i in np.nonzero(grad))]:
            kept, losses = array[at], []
            for by in (1e-5, -1e-5):
                array[at] = kept + by
                losses.append(-net.predict(h, y)[0].sum())
            array[at] = kept
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grad[at], abs=1e-6)


def test_training_gradients_match_finite_differences():
    draw = np.random.default_rng(4)
    net = gated_lm.GatedNetwork.fresh(4, np.ones(gated_lm.CLASSES), np.ones(gated_lm.FREQUENT))
    net = gated_lm.GatedNetwork(*[a.astype(np.float64) for a in net.arrays()])
    texts = [np.array(t) for t in ([7, 9, 7, 4100], [9, 3], [70, 7, 9])]  # two of them share a lane
    past, start = gated_lm.no_past(net), [a.copy() for a in net.arrays()]
    gated_lm.train(net, texts, lanes=2, past=past)
    for place, (before, after, seen) in enumerate(zip(start, net.arrays(), past)):
        moved = np.argwhere(before != after)
        for at in map(tuple, moved[draw.integers(0, len(moved), 6)]):
            losses = []
            for by in (1e-4, -1e-4):
                arrays = [a.copy() for a in start]
                arrays[place][at] += by
                losses.append(-gated_lm.log_likelihoods(gated_lm.GatedNetwork(*arrays), texts).sum())
            gradient = np.clip((losses[0] - losses[1]) / 2e-4 / 9 * 20, -1, 1)
            assert seen[at] - 1e-3 == pytest.approx(gradient**2, rel=1e-3, abs=1e-6)
            assert abs(gradient) < 1e-4 or (after[at] < before[at]) == (gradient > 0)


def test_large_logits_still_give_a_distribution():
    net = gated_lm.GatedNetwork.fresh(4, np.ones(gated_lm.CLASSES), np.ones(gated_lm.FREQUENT))
    net.to_class *= 1000
    net.to_word *= 3000
    every = np.arange(gated_lm.START)
    log_p, _ = net.predict(np.full((len(every), 4), 0.9, np.float32), every)
    assert np.isfinite(log_p).all() and np.exp(log_p).sum() == pytest.approx(1, abs=1e-3)


def test_words_are_numbered_once_however_often_they_occur(monkeypatch):
    hashed, crc32 = [], gated_lm.zlib.crc32
    monkeypatch.setattr(gated_lm.zlib, "crc32", lambda data: hashed.append(data) or crc32(data))
    found, place, lengths = gated_lm.distinct_words(["The cat sat" + " on a mat" * 500, None, "", "the bat"])
    rank, token = gated_lm.number(found, pa.array(["the", ""]))
    assert len(found) == 8 and lengths.tolist() == [1504, 1, 1, 3]
    assert sorted(hashed) == sorted({w[-2:].encode() for w in found.to_pylist()})
    line = [found[i].as_py() for i in place[-3:]]
    assert line == ["the", "bat", gated_lm.END] and rank[place[-3:]].tolist() == [0, -1, 1]
    assert token[place[-3:]].tolist() == [0, gated_lm.FREQUENT + crc32(b"at") % gated_lm.ENDINGS, 1]
    assert [len(part) for part in gated_lm.distinct_words([])] == [0, 0, 0]


def test_every_token_of_a_long_text_is_learned_once():
    seen = []

    class Watched(gated_lm.GatedNetwork):
        def predict(self, h, y, learn=False):
            seen.extend(y.tolist())
            return super().predict(h, y, learn)

    net = Watched.fresh(4, np.ones(gated_lm.CLASSES), np.ones(gated_lm.FREQUENT))
    text = np.random.default_rng(5).integers(0, gated_lm.START, 9001)
    before = gated_lm.log_likelihoods(net, [text])[0]
    seen.clear()
    gated_lm.train(net, [text, text[:3]], stretch=100)
    assert Counter(seen) == Counter([*text.tolist(), *text[:3].tolist()])
    assert gated_lm.log_likelihoods(net, [text])[0] > before


def test_network_learns_from_every_document_once(spark):
    draw = np.random.default_rng(7)
    net = gated_lm.GatedNetwork.fresh(4, np.ones(gated_lm.CLASSES), np.ones(gated_lm.FREQUENT))
    texts = [np.tile([7, 9, 11], draw.integers(1, 4)) for _ in range(9000)]
    lines = spark.createDataFrame([(i, t.astype(np.uint16).tobytes()) for i, t in enumerate(texts)], "draw long, tokens binary")
    trained, learned = gated_lm.train_on_all(net, lines, trainers=5, at_once=2)
    assert learned == sum(map(len, texts))
    assert gated_lm.log_likelihoods(trained, texts[:50]).sum() > gated_lm.log_likelihoods(net, texts[:50]).sum() / 2
    assert gated_lm.train_on_all(net, lines.limit(0), trainers=2)[1] == 0


def test_base_score_counts_every_word(spark):
    texts = {1: "The cat the", 2: None, 3: "dog cat rare", 4: "unseen The"}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    rows = {r.doc_id: r for r in gated_lm.score_texts(docs, docs.filter("doc_id < 4"), known=2, trainers=1).collect()}
    counts = Counter(w for i in (1, 2, 3) for w in gated_lm.words(texts[i]))
    for i, text in texts.items():
        found = gated_lm.words(text)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in found))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(found), sum(w in counts for w in found))
        assert rows[i].score < 0


def test_words_are_split_at_ascii_white_space_only():
    text = "\tÀ B\x1cc D\x0b\x0ce\x85 \r\n"
    assert gated_lm.words(text) == ["À", "b\x1cc d", "e\x85", gated_lm.END]
    assert gated_lm.words(" \n") == gated_lm.words(None) == [gated_lm.END]


def test_urls_of_repeated_pages_and_empty_tables(spark):
    # Made-up pages with a column named like one that the judge uses.
    rows = [(1, "http://a.net/x", None, 7), (1, "http://a.net/x", None, 7), (2, "http://b.info/", '<a href="http://a.net/">', 8)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host int")
    assert sorted((r.page_id, r.host, r.verdict) for r in url_trust.judge_urls(pages).collect()) == [(1, "a.net", "block"), (1, "a.net", "block"), (2, "b.info", "block")]
    assert url_trust.judge_urls(pages.limit(0)).isEmpty()


def test_embedding_links_of_extra_columns_and_empty_tables(spark):
    rows = [(4, [1.0, 2.0], 1, 9), (2, [2.0, 4.0], 1, 9), (3, [1.0, -2.0], 1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int, component_id int")
    found = embedding_dedup.link_embeddings(vectors).select("vec_id", "n_links", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == [(2, 1, 2, True), (3, 0, 3, True), (4, 1, 2, False)]
    assert embedding_dedup.link_embeddings(vectors.limit(0)).isEmpty()


def test_language_model_without_training_or_with_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (2, None, 6)], "doc_id int, text string, score int")
    rows = gated_lm.score_texts(docs, docs.limit(0), trainers=1).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(r.base_score == 0 and math.isfinite(r.score) and r.score < 0 for r in rows)


def test_language_is_the_smallest_compressed_size(spark):
    import zstandard

    # Made-up words; dictionaries "aa" and "ab" are equal, so the first by name wins.
    samples = {"ab": b"kalomi tenkalo milo " * 40, "aa": b"kalomi tenkalo milo " * 40, "bb": b"schur gefein urschge " * 40}
    texts = ["kalomi tenkalo milo kalomi", "gefein urschge schur gefein", "", None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, score int")
    rows = {r.doc_id: r for r in language_id.identify_language(docs, samples, min_margin=0.0).collect()}
    for i, text in enumerate(texts[:2]):
        size = {}
        for lang, sample in samples.items():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            size[lang] = len(zstandard.ZstdCompressor(level=19, dict_data=known).compress(language_id.letters(text)))
        assert rows[i].lang_pred == min(size, key=lambda lang: (size[lang], lang)) == ("aa", "bb")[i]
    assert rows[2].lang_pred == rows[3].lang_pred == "und"
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}
    assert language_id.identify_language(docs.limit(0), samples).isEmpty()


def test_toxicity_without_labels_and_with_null_texts(spark):
    docs = spark.createDataFrame([(1, "a river", 5), (1, "a river", 5), (2, None, 6), (3, "", 7)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.Lexicon({}, frozenset())).isEmpty()
