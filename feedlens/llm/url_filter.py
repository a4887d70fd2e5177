"""Judging URLs by listed rules and by association rules mined from them.

Listed rules name a host and the start of a path; the longest that fits decides.
The URLs that they decide are labelled examples.  FP-growth finds combinations
of URL tokens that go with one of the two verdicts, and the rules that are
frequent, confident and no longer than needed judge the URLs that no listed rule
reaches.  Mined rules are matched by an inverted index from tokens to rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def listed_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.org/es/`` fits its host and all subdomains when the
    path starts with the rule's path.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        inside = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        fits = F.when(inside, F.lit(rule)).otherwise(fits)
    return fits


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: every domain ending of the host, its words, and the path's words without digits."""
    labels = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("."), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = lambda text, mark: F.transform(F.regexp_extract_all(text, F.lit(r"([^\W\d_]+)"), 1), lambda w: F.concat(F.lit(mark), w))
    return F.filter(F.array_distinct(F.concat(endings, words(host, "host:"), words(path, "path:"))), lambda t: t != ".")


def twin_tokens(labelled: DataFrame, support: float) -> dict[str, str]:
    """The tokens in at least ``support`` of the rows, each with the first one that occurs in exactly the same rows.

    A row of ``t`` tokens allows at most ``t / support`` of them.  Which rows a token is in is told by
    their number and two combined hashes.
    """
    rows = labelled.select("tokens", F.monotonically_increasing_id().alias("row"))
    least = support * rows.count()
    found = (rows.select("row", F.explode("tokens").alias("token")).groupBy("token")
             .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b"))
             .where(F.col("n") >= least).orderBy("token").collect())
    first: dict[tuple[int, int, int], str] = {}
    return {r.token: first.setdefault((r.n, r.a, r.b), r.token) for r in found}


def mine_rules(labelled: DataFrame, support: float, confidence: float, longest: int = 3) -> list[tuple[frozenset[str], str, float]]:
    """Rules (tokens, verdict, confidence) from rows of ``tokens`` and ``verdict``.

    Tokens in less than ``support`` of the rows are in no rule, so a row of ``t``
    tokens allows at most ``t ** longest / support`` rules however many rows there
    are.  A rule is left out when fewer of its tokens give the same verdict at
    least as confidently.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    if items.isEmpty():
        return []
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    rows = (found.where((F.size("antecedent") <= longest) & F.col("consequent")[0].startswith("verdict=")
                        & ~F.exists("antecedent", lambda t: t.startswith("verdict=")))
            .select("antecedent", "consequent", "confidence").collect())
    kept: list[tuple[frozenset[str], str, float]] = []
    for tokens, verdict, sure in sorted(rows, key=lambda r: (len(r[0]), -r[2], sorted(r[0]))):
        rule = frozenset(tokens), verdict[0].removeprefix("verdict="), sure
        if not any(k[0] < rule[0] and k[1] == rule[1] and k[2] >= sure for k in kept):
            kept.append(rule)
    return kept


def with_twins(tokens: Column, twins: dict[str, str]) -> Column:
    """Replace tokens by the one that stands for all that occur in the same rows, and drop those without one."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda own: sorted({twins[t] for t in own if t in twins}))
    return F.pandas_udf(run, "array<string>")(tokens)


def judge_tokens(tokens: Column, rules: list[tuple[frozenset[str], str, float]], otherwise: str = ALLOW) -> Column:
    """The verdict of the most confident mined rule whose tokens are all there, the longer first among equals."""
    index: dict[str, list[int]] = defaultdict(list)
    for i, (own, _, _) in enumerate(rules):
        for token in own:
            index[token].append(i)
    index = dict(index)

    def verdict(own: Sequence[str]) -> str:
        hits: dict[int, int] = defaultdict(int)
        for token in own:
            for i in index.get(token, ()):
                hits[i] += 1
        fired = [i for i, n in hits.items() if n == len(rules[i][0])]
        return rules[max(fired, key=lambda i: (rules[i][2], len(rules[i][0]), -i))][1] if fired else otherwise

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(verdict)

    return F.pandas_udf(run, "string")(tokens)


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], support: float = 0.005,
               confidence: float = 0.8, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the listed rule or null) and ``verdict`` for every row.

    Null URLs and strings without ``://`` have an empty host and path, no tokens
    and the verdict ``allow``, as have URLs that no rule reaches.
    """
    host, path = host_and_path(F.col(url_col))
    rows = (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
            .withColumn("rule", listed_rule(F.col("host"), F.col("path"), [*allow, *block]))
            .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    listed = F.when(F.col("rule").isin(*block), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    rows = materialize(rows.withColumn("verdict", listed), "urls")
    # Tokens that always occur together would make rules of all their combinations, so they are mined as one;
    # a URL with any of them then has what stands for them.
    labelled = rows.where("verdict is not null")
    twins = twin_tokens(labelled, support)
    rules = mine_rules(labelled.withColumn("tokens", with_twins(F.col("tokens"), twins)), support, confidence)
    return rows.select("page_id", "host", "path", "rule",
                       F.coalesce("verdict", judge_tokens(with_twins(F.col("tokens"), twins), rules)).alias("verdict"))
