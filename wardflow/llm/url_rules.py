"""Allow and block rules on host and path, matched to urls in one sorted sweep.

A host written backwards (``com.example.www.``) begins with the key of every
host above it, so a rule's host covers one interval of the sorted keys, and
intervals are either nested or apart.  Urls and rules are dealt into the same
ranges of keys, a rule into every range that its interval meets.  Each range is
sorted and swept once: a stack holds the rules whose interval is open, nested
ones on top, and a url looks for its rule in the stack.

A host with a large share of all urls fills several ranges, and its urls are
spread over them.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = chr(0x10FFFF)  # sorts after every character
ROWS = "range int, key string, is_url int, id string, host string, path string, verdict string"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def host_key(host: Column) -> Column:
    """The host's labels backwards, each with a full stop after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


class Sweep:
    """Urls and rules in the order of their keys, rules before the urls of the same key."""

    def __init__(self) -> None:
        self.open: list[tuple[str, str, dict[str, str]]] = []  # (key, host, {path: verdict})

    def close_before(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        self.close_before(key)
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, host, {}))
        paths = self.open[-1][2]
        paths[path] = max(verdict, paths.get(path, ""))  # of two verdicts the later in the alphabet: block

    def rule_for(self, key: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, with its verdict."""
        self.close_before(key)
        best, found = (-1, -1), (None, None)
        for _, host, paths in self.open:
            # Few lengths, however many rules a host has.
            for size in {len(start) for start in paths} if len(paths) < 8 else range(len(path) + 1):
                start = path[:size]
                if start in paths and (size + len(host), len(host)) > best:
                    best, found = (size + len(host), len(host)), (host + start, paths[start])
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row of ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block").  A rule
    fits its host and all hosts below it when the url's path starts with the
    rule's; the longest (host and path together, then host) wins, and of two equal
    ones the blocking one.  Rules with a null are left out.  A url that no rule
    fits gets ``default`` and a null rule.  Repeated rows stay; an empty table
    gives no rows.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = split_url(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").cast("string").alias("id"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host"))).withColumn("range", F.pmod(F.xxhash64("id", "path"), F.lit(1 << 20)).cast("int"))
    # Bounds of the ranges, from a sample of fixed size per range.
    sample = sorted(row.key for row in urls.orderBy(F.xxhash64("id", "path")).select("key").limit(50 * ranges).collect())
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def deal_urls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = []
            for key, spread in zip(batch["key"], batch["range"]):
                low, high = bisect_left(bounds, key), bisect_right(bounds, key)
                places.append(low + spread % (high - low + 1))
            yield batch.assign(range=places, is_url=1, verdict=None)

    def deal_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [list(range(bisect_left(bounds, key), bisect_right(bounds, key + LAST) + 1)) for key in batch["key"]]
            yield batch.assign(range=spans, is_url=0, id=None).explode("range").astype({"range": "int32"})

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, Sweep()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.range != at:
                    at, state = row.range, Sweep()
                if row.is_url:
                    out.append((row.id, row.host, row.path, *state.rule_for(row.key, row.path)))
                else:
                    state.add(row.key, row.host, row.path, row.verdict)
            yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])

    known = rules.select("host", "path", "verdict").dropna().withColumn("key", host_key(F.col("host")))
    dealt = urls.mapInPandas(deal_urls, ROWS).unionByName(known.mapInPandas(deal_rules, ROWS))
    swept = dealt.repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url").mapInPandas(sweep, "page_id string, host string, path string, rule string, verdict string")
    return swept.withColumn("page_id", F.col("page_id").cast("long")).withColumn("verdict", F.coalesce("verdict", F.lit(default)))
