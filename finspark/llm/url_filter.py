"""URL filter lists applied to crawled pages.

A listed entry is a host and the start of a path, and fits the host, all its
subdomains and all paths that start so. Each URL is turned into the few entries
that could fit it. A blocked Bloom filter of the list, a table of 64-bit blocks,
lets through those that may be listed, and an exact hash join with the list
removes the filter's false positives.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.functions.bloom import bits_of, block_of, bloom_blocks


def url_host(url: str) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", max_blocks: int = 1 << 20,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of the longest listed entry that fits each page's URL.

    ``listed`` has ``host``, ``path`` and ``verdict``. A path ends in ``/`` or
    is a URL's whole path. Of entries equally long the one with the longer host
    wins, and of a repeated entry the alphabetically last verdict. URLs that no
    entry fits, null URLs and all URLs under an empty list get ``default`` and a
    null ``rule``. Repeated rows stay; other columns are not read.

    The filter is broadcast. It has a block for every four entries but at most
    ``max_blocks``; beyond that more false positives reach the exact join."""
    rules = (listed.where("host is not null and path is not null")
             .groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"))
             .agg(F.max("verdict").alias("verdict")))
    size = rules.agg(F.count("*"), F.max(F.size(F.split("key", r"\.")))).first()
    depth = listed.agg(F.max(F.size(F.split("path", "/")))).first()[0] or 0
    blocks = min(max_blocks, max(64, 1 << (size[0] // 4).bit_length()))

    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    split = urls.select("url").where("url is not null").distinct().select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - (size[1] or 0)), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.sequence(F.lit(1), F.least(F.lit(depth), F.size(steps))),
                         lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.when(i < F.size(steps), "/").otherwise("")))
    tried = (split.select("url", F.explode(hosts).alias("own"), F.array_distinct(F.array_append(starts, F.col("path"))).alias("starts"))
             .select("url", "own", F.explode("starts").alias("start"))
             .select("url", F.length("own").alias("host_length"), F.concat("own", "start").alias("key"))
             .withColumn("block", block_of("key", blocks)))
    possible = (tried.join(F.broadcast(bloom_blocks(rules, blocks)), "block")
                .where(F.col("bits").bitwiseAND(bits_of("key")) == bits_of("key")).select("url", "key", "host_length"))
    fitting = possible.join(rules, ["key", "host_length"])
    best = fitting.groupBy("url").agg(F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "host_length")).alias("best"))
    return urls.join(best, "url", "left").select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path"), F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
