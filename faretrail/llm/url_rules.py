"""Allow and block rules for URLs, by host and path.

A rule names a host, which covers its subdomains, and the start of a path. Each URL is
expanded to every host suffix and path folder that a rule could name, and each such
expression is looked up by a short prefix of its digest. Full digests then confirm, and
the most specific rule decides. The expansion is as deep as the deepest rule, so a URL
with thousands of folders costs no more than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BITS = 32


def host_of(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, PREFIX_BITS // 4), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per distinct (key, url): key, url, host, path, rule, verdict.

    `rules` has host, path and verdict; a rule fits URLs of its host or a subdomain whose path starts with its path. The
    longest host wins, then the longest path, then `block`. Without a fitting rule, `rule` is null and the verdict `default`.
    Null URLs and URLs without `://` have an empty host and path.
    """
    named = rules.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"),
        # A rule's last folder; what follows it in the rule is compared as text.
        F.regexp_extract("path", r"^(.*/)?", 0).alias("_folder"),
    ).withColumn("_digest", _digest(F.col("_host"), F.col("_folder"))).withColumn("_short", _short(F.col("_digest")))
    deepest = named.agg(F.max(F.size(F.split("_host", r"\."))), F.max(F.size(F.split("_folder", "/")))).first()
    labels, folders = deepest[0] or 0, deepest[1] or 0

    parts = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url")).withColumns({"_h": host_of(F.col("_url")), "_p": path_of(F.col("_url"))})
    pieces, steps = F.split("_h", r"\."), F.split("_p", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(pieces), F.lit(max(1, labels)))),
                           lambda n: F.array_join(F.slice(pieces, 0 - n, n), "."))
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size(steps), F.lit(max(1, folders)))),
                         lambda n: F.when(n == 1, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), n - 1), "/"), F.lit("/"))))
    digests = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda f: _digest(h, f))))
    looked_up = parts.withColumn("_d", F.explode_outer(digests)).withColumn("_short", _short(F.col("_d")))
    fits = (F.col("_d") == F.col("_digest")) & F.startswith("_p", "_path")
    found = looked_up.join(named, "_short", "left").withColumn(
        "_fit", F.when(fits, F.struct(F.length("_host").alias("a"), F.length("_path").alias("b"), (F.col("_verdict") == "block").alias("c"),
                                      F.concat("_host", "_path").alias("rule"), F.col("_verdict").alias("verdict"))))
    best = found.groupBy("_key", "_url", "_h", "_p").agg(F.max("_fit").alias("_fit"))
    return best.select(F.col("_key").alias(key), F.col("_url").alias(url), F.col("_h").alias("host"), F.col("_p").alias("path"),
                       F.col("_fit.rule").alias("rule"), F.coalesce("_fit.verdict", F.lit(default)).alias("verdict"))
