"""Judge urls by allow and block rules, and all other urls by their host's place in the link graph.

Trust spreads forward along links from hosts with allowed pages: what a good site links to is
probably good. Distrust spreads backward from hosts with blocked pages: who links to a bad
site is probably bad. Both are personalised PageRank walks. A third and fourth walk start at
all pages alike; the share of a host's visits that come from trusted or blocked pages, rather
than the visits themselves, counts, so large hosts are not judged by size. A host is judged by
the share among the visits that its links bring: its own start says nothing about a host
without rules, and would hide even links that all lead to blocked pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import read_table, saved

#: host and path prefix, verdict
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, and the longest fitting rule with its verdict (null where none fits)."""
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, verdict in sorted(rules, key=lambda r: len(r[0])):  # the longest is tested first
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, ruled = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(ruled)
    return pages.withColumns({"rule": rule, "ruled": ruled})


def host_links(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(src, dst, n, named, good, bad): links between hosts, from absolute links in pages and from each host to its parent domain and back.

    Of the ``named`` links, those in pages, ``good`` lead to urls that a rule allows and ``bad`` to blocked ones.
    """
    hrefs = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), F.lit(1))
    outward = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(hrefs)).alias("href"))
    url = F.when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href")).otherwise(F.col("href"))
    outward = apply_rules(outward.select("src", url.alias("url")), rules).withColumnRenamed("host", "dst")
    linked = outward.filter("src != '' AND dst != '' AND src != dst").groupBy("src", "dst").agg(
        F.count("*").alias("n"), F.count("*").alias("named"), F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad")
    )
    hosts = pages.select("host").union(linked.select("dst")).filter("host != ''").distinct()
    labels = F.size(F.split("host", r"\."))
    above = F.explode(F.sequence(F.lit(2), labels))
    chain = hosts.filter(labels > 2).select("host", above.alias("k")).select(
        F.expr("substring_index(host, '.', -k)").alias("dst"),
        F.expr("substring_index(host, '.', -(k + 1))").alias("src"),
    ).filter("src != dst").distinct()
    both = chain.select("src", "dst").union(chain.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    none = F.lit(0).cast("long")
    both = both.select("src", "dst", F.lit(1).cast("long").alias("n"), none.alias("named"), none.alias("good"), none.alias("bad"))
    return linked.union(both).groupBy("src", "dst").agg(*[F.sum(c).alias(c) for c in ("n", "named", "good", "bad")])


def rank_hosts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, damping: float = 0.85, rounds: int = 8) -> DataFrame:
    """(host, trust, distrust, leaning) from pages with host and ruled columns.

    Trust and distrust are 0 to 1; ``leaning`` is the distrust less the trust that links alone bring.
    A host without pages starts from the rules' verdicts on the urls that link to it.
    """
    links = saved(host_links(pages, rules), "host-links")
    share = lambda verdict: (F.sum(F.when(F.col("ruled") == verdict, 1).otherwise(0)) / F.count("*"))
    seeds = pages.filter("host != ''").groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    every = links.select(F.col("src").alias("host")).union(links.select("dst")).union(seeds.select("host")).distinct()
    named = links.groupBy(F.col("dst").alias("host")).agg(*[F.try_divide(F.sum(c), F.sum("named")).alias(f"named_{c}") for c in ("good", "bad")])
    start = every.join(seeds, "host", "left").join(named, "host", "left").select(
        "host", *[F.coalesce(c, f"named_{c}", F.lit(0.0)).alias(c) for c in ("good", "bad")]
    )
    sent = links.groupBy(F.col("src").alias("host")).agg(F.sum("n").alias("n_out"))
    received = links.groupBy(F.col("dst").alias("host")).agg(F.sum("n").alias("n_in"))
    fixed = saved(start.join(sent, "host", "left").join(received, "host", "left"), "host-seeds")
    walks = {"trust": "good", "visits": "1.0D", "distrust": "bad", "origins": "1.0D"}
    ranks = fixed.select("*", *[F.expr(seed).alias(walk) for walk, seed in walks.items()])
    brought = lambda part, whole: F.coalesce(F.try_divide(f"got_{part}", f"got_{whole}"), F.lit(0.0))
    for _ in range(rounds):
        onward = links.join(ranks, links.src == ranks.host).select(
            F.col("dst").alias("reached"), *[(F.col(w) * F.col("n") / F.col("n_out")).alias(w) for w in ("trust", "visits")],
            *[F.lit(0.0).alias(w) for w in ("distrust", "origins")],
        )
        back = links.join(ranks, links.dst == ranks.host).select(
            F.col("src").alias("reached"), *[F.lit(0.0).alias(w) for w in ("trust", "visits")],
            *[(F.col(w) * F.col("n") / F.col("n_in")).alias(w) for w in ("distrust", "origins")],
        )
        got = onward.union(back).groupBy("reached").agg(*[F.sum(w).alias(f"got_{w}") for w in walks])
        ranks = saved(
            fixed.join(got, fixed.host == got.reached, "left").select(
                fixed["*"],
                *[((1 - damping) * F.expr(seed) + damping * F.coalesce(f"got_{walk}", F.lit(0.0))).alias(walk) for walk, seed in walks.items()],
                (brought("distrust", "origins") - brought("trust", "visits")).alias("leaning"),
            ),
            "host-ranks",
        )
    return ranks.select("host", (F.col("trust") / F.col("visits")).alias("trust"), (F.col("distrust") / F.col("origins")).alias("distrust"), "leaning")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page.

    A rule's verdict holds; otherwise the url is blocked if its host's links bring more
    distrust than trust, by over ``threshold`` of all they bring. A null url or one without ``://`` has an empty host and
    path and is allowed. Null html has no links; repeated rows are judged alike.
    Other columns are ignored, and an empty table gives an empty result.
    """
    ruled = apply_rules(pages, rules)
    hosts = rank_hosts(ruled.select("host", "html", "ruled"), rules)
    judged = ruled.select("page_id", "host", "path", "rule", "ruled").join(hosts, "host", "left")
    blocked = F.coalesce(F.col("leaning") > threshold, F.lit(False))
    verdict = F.coalesce("ruled", F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's url."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url", "html"))
