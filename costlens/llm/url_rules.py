"""URL filtering by rules on a host and a path.

A URL is expanded into the expressions that a rule could have: the suffixes of its
host that have as many labels as some rule's host, each with the prefixes of its path
that are as long as some rule's path. So a host of many thousand labels costs no more
than reading it.
Expressions meet rules in an equi-join on the first 32 bits of their SHA-256
digests; the full digests then confirm, and the longest rule wins.

Distinct addresses are judged, not pages, so a host with a third of all pages
is expanded once for each of its few path beginnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; empty for NULL and for a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _labels(host: Column) -> Column:
    """How many labels a host has: one more than its dots."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict`` to pages;
    input columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's. Of rules that fit, the one with the longest host and path wins, and
    ``block`` wins between equal ones. A URL that no rule fits gets ``default``.
    """
    # As many values as rule paths have lengths and rule hosts have numbers of labels.
    known = rules.where("host is not null and path is not null")
    lengths, depths = (sorted(r[0] for r in known.select(c).distinct().collect()) for c in (F.length("path"), _labels(F.col("host"))))
    pages = pages.drop("rule", "verdict").withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    start = F.substring("path", 1, max(lengths, default=0))

    suffixes = [F.when(_labels(F.col("host")) >= n, F.substring_index("host", ".", -n)) for n in depths]
    hosts = F.array_compact(F.array(*suffixes).cast("array<string>"))
    prefixes = F.filter(
        F.transform(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"),
                    lambda n: F.when(F.length("start") >= n, F.substring(F.col("start"), F.lit(1), n))),
        lambda p: p.isNotNull(),
    )
    digest = F.sha2("rule", 256)
    asked = (
        pages.select("host", start.alias("start")).distinct()
        .select("host", "start", F.explode(hosts).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "start", F.explode(F.transform("prefixes", lambda p: F.concat("suffix", p))).alias("rule"))
        .select("host", "start", digest.alias("digest"), F.substring(digest, 1, 8).alias("short"))
    )
    known = (
        rules.select(F.concat("host", "path").alias("rule"), "verdict").where("rule is not null")
        .select("rule", "verdict", digest.alias("known"), F.substring(digest, 1, 8).alias("short"))
    )
    best = F.max(F.struct(F.length("rule"), (F.col("verdict") == "block").alias("block"), "rule", "verdict"))
    found = (
        asked.join(known, "short").where("digest = known")
        .groupBy("host", "start").agg(best.alias("best"))
        .select("host", "start", "best.rule", "best.verdict")
    )
    return (
        pages.withColumn("start", start).join(found, ["host", "start"], "left").drop("start")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )
