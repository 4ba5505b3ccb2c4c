"""Allowing and blocking urls by given rules and by association rules mined from them.

Given rules decide the urls they fit. Those urls, with their verdicts, are the labelled
transactions from which FP-growth mines combinations of url tokens that go with a
verdict. Combinations with enough support and confidence decide the other urls: an
inverted index from tokens to combinations finds those that a url holds in full. Only
built-in expressions and Spark's own FP-growth are used.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import stored

SUPPORT, CONFIDENCE = 0.02, 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _given(rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits the columns ``host`` and ``path``, else null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for domain, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + domain) & F.col("path").startswith(start)
        chosen = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(url: Column) -> Column:
    """Distinct lower-case words of a url, with every number written as ``#``."""
    words = F.split(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"\d+", "#"), r"[^\p{L}#]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def companions(labelled: DataFrame) -> dict[str, str]:
    """Tokens that only occur together in the labelled urls, each with the first of its group.

    Only tokens frequent enough to be mined count, of which there are at most
    1 / SUPPORT for every token of an average url.
    """
    rows = labelled.select(F.xxhash64("tokens", "verdict").alias("of"), F.explode("tokens").alias("token"))
    places = [F.count(F.lit(1)).alias("n"), F.sum(F.col("of").bitwiseAND(0xFFFFFFFF)), F.bit_xor("of")]
    groups = rows.groupBy("token").agg(*places).where(F.col("n") >= F.lit(SUPPORT * labelled.count()))
    alike = groups.groupBy(*groups.columns[1:]).agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {token: row.tokens[0] for row in alike.select("tokens").collect() for token in row.tokens[1:]}


def merged(tokens: Column, groups: dict[str, str]) -> Column:
    """``tokens`` with one token for each group that always occurs together."""
    if not groups:
        return tokens
    names = F.create_map(*[F.lit(x) for pair in groups.items() for x in pair])
    return F.array_distinct(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(names, t), t)))


def mine_combinations(labelled: DataFrame) -> DataFrame:
    """``(combination, token, size, verdict, confidence)``: one row per token of every combination kept.

    A combination goes if, less one token, it gives the same verdict with no less confidence: a
    url that holds the whole holds the part as well.
    """
    marked = labelled.select(F.concat(F.array(F.concat(F.lit("verdict:"), "verdict")), "tokens").alias("items"))
    mined = FPGrowth(minSupport=SUPPORT, minConfidence=CONFIDENCE).fit(marked).associationRules
    verdict = F.get("consequent", F.lit(0))
    found = stored(mined.where(verdict.startswith("verdict:")).select("antecedent", verdict.alias("verdict"), "confidence"))
    whole = F.array_sort("antecedent")
    parts = F.transform("antecedent", lambda token: F.array_remove(whole, token))
    shorter = found.select(whole.alias("part"), "verdict", F.col("confidence").alias("part_confidence"))
    as_good = found.select("antecedent", "verdict", "confidence", F.explode(parts).alias("part")).join(shorter, ["part", "verdict"])
    kept = found.join(as_good.where("part_confidence >= confidence"), ["antecedent", "verdict"], "left_anti")
    return kept.select(
        F.xxhash64(F.array_sort("antecedent"), "verdict").alias("combination"),
        F.explode("antecedent").alias("token"),
        F.size("antecedent").alias("size"),
        F.substring("verdict", 9, 1000).alias("verdict"),
        "confidence",
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``row`` (a struct of all input columns), ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    ``rules`` are (host, start of the path, verdict); a rule fits its host and all
    subdomains, and the longest fitting one wins. Other urls, null and malformed ones
    included, get the verdict of their most confident mined combination, of several the
    longer one, then ``block``; without any they get ``otherwise``.
    """
    parted = pages.select(F.struct("*").alias("row"), F.col(url).alias("url"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    ruled = parted.withColumn("given", _given(rules))
    known = ruled.where("given is not null").select(F.col("given.verdict").alias("verdict"), url_tokens(F.col("url")).alias("tokens"))
    groups = companions(known)
    index = stored(mine_combinations(known.withColumn("tokens", merged(F.col("tokens"), groups))))
    tokens = ruled.where("given is null and url is not null").select("url").distinct()
    held = tokens.select("url", F.explode(merged(url_tokens(F.col("url")), groups)).alias("token")).join(index, "token")
    full = held.groupBy("url", "combination", "size", "verdict", "confidence").agg(F.count(F.lit(1)).alias("n")).where("n = size")
    best = full.groupBy("url").agg(F.max(F.struct("confidence", "size", "verdict")).alias("mined"))
    joined = ruled.join(best, "url", "left")
    return joined.select(
        "row",
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined.verdict", F.lit(otherwise)).alias("verdict"),
    )
