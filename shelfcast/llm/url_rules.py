"""Judging urls by allow and block rules with a sort-merge range join.

A url's key is its host with the labels reversed, then its path, so a host and all
its subdomains are one interval of keys. Rules and urls are dealt out by ranges of
keys and sorted together. One sweep over each range keeps the rules whose interval
is open on a stack; the innermost ones are the most specific.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shelfcast.llm.storage import saved

#: (verdict, host, path): the longest rule that fits decides.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: The verdict on urls that no rule fits.
DEFAULT_VERDICT = "allow"
#: Urls are dealt out to at least ``MIN_RANGES`` ranges, of about ``URLS_PER_RANGE`` at most.
MIN_RANGES = 64
URLS_PER_RANGE = 1_000_000
#: Keys sampled for each range to find its limits.
SAMPLED_KEYS = 50


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The labels in reverse, each followed by a dot: subdomains follow their domain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _range_of(limits: list[str]):
    """The range that a key falls in."""

    @pandas_udf("int")
    def at(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(limits, k)).astype("int32")

    return at


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of some ranges in order of range, key and kind; yields urls with their rule."""
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    current = None
    for frame in frames:
        found = []
        for part, key, host, path, verdict in zip(frame.part, frame.key, frame.host, frame.path, frame.verdict):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                # Of two equal rules the first by verdict counts.
                stack[-1][1].setdefault(path, (host + path, verdict))
                continue
            fits = [
                (len(rule), len(domain), rule, says)
                for domain, rules in stack
                for end in {len(p) for p in rules}
                if len(path) >= end and (hit := rules.get(path[:end]))
                for rule, says in [hit]
            ]
            found.append(max(fits)[2:] if fits else (None, DEFAULT_VERDICT))
        urls = frame[frame.verdict.isna()]
        if urls.empty:  # only rules
            continue
        yield pd.DataFrame(
            {"id": urls.id, "host": urls.host, "path": urls.path, "rule": [f[0] for f in found], "verdict": [f[1] for f in found]}
        )


def judge_urls(pages: DataFrame, rules: DataFrame, partitions: int | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rules`` has verdict, host and path. A rule fits its host and all subdomains
    if the url's path starts with the rule's. The longest wins, then the longer
    host. Null urls have an empty host and path. Equal rows give equal rows, and an
    empty table gives an empty result. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = (
        pages.select(F.col("page_id").alias("id"), "url")
        .select("id", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("verdict"))
        # The hash spreads a url that many pages share over several ranges.
        .withColumn("key", F.concat(host_key(F.col("host")), "path", F.lit("\x00"), F.hex(F.xxhash64("id", F.monotonically_increasing_id()))))
    )
    urls = saved(urls, "urls")
    total = urls.count()
    partitions = partitions or max(MIN_RANGES, total // URLS_PER_RANGE)
    share = min(1.0, SAMPLED_KEYS * partitions / max(1, total))
    sample = sorted(r.key for r in urls.select("key").sample(share, 7).collect())
    limits = [sample[len(sample) * i // partitions] for i in range(1, partitions)] if sample else []
    part = _range_of(limits)
    ruled = rules.select(F.lit(None).cast(pages.schema["page_id"].dataType).alias("id"), "host", "path", "verdict", host_key(F.col("host")).alias("key"))
    # A rule goes to every range that its interval of keys meets.
    spread = ruled.withColumn("part", F.explode(F.sequence(part("key"), part(F.concat(F.col("key"), F.lit("\U0010ffff"))))))
    both = spread.unionByName(urls.withColumn("part", part("key")))
    swept = (
        both.repartition(partitions, "part")
        .sortWithinPartitions("part", F.substring_index("key", "\x00", 1), F.col("verdict").asc_nulls_last())
        .mapInPandas(_sweep, f"id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    )
    return swept.withColumnRenamed("id", "page_id")


def default_rules(pages: DataFrame) -> DataFrame:
    """``RULES`` as a table."""
    return pages.sparkSession.createDataFrame(RULES, "verdict string, host string, path string")
