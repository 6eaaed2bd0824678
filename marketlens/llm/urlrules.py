"""Allow and block lists for web addresses.

Rules are compiled into a trie over host labels in reverse order (``org``, ``example``, ``news``),
whose nodes hold a second trie over path segments.  An address walks down both and takes the longest
rule that it meets.  The tries are broadcast; their size is bounded, as larger lists are compiled and
applied in blocks of rules, with the longest match so far carried from one pass to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import saved

BLOCK_RULES = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE = "host string, path string, verdict string"
MATCH = "length int, host_length int, verdict string, rule string"

#: Sections of example sites that the corpus takes or leaves out.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


class Paths:
    """Path rules of one host: whole segments lead on, the last piece of a rule may end within a segment."""

    __slots__ = ("next", "ends")

    def __init__(self):
        self.next: dict[str, Paths] = {}
        self.ends: dict[str, tuple] = {}

    def add(self, path: str, match: tuple) -> None:
        *whole, last = path.split("/")
        node = self
        for segment in whole:
            node = node.next.setdefault(segment, Paths())
        node.ends[last] = max(match, node.ends.get(last, match))

    def matches(self, path: str) -> Iterator[tuple]:
        node, start = self, 0
        while node is not None:
            stop = path.find("/", start)
            segment = path[start:] if stop < 0 else path[start:stop]
            for length in {len(end) for end in node.ends}:
                found = node.ends.get(segment[:length]) if length <= len(segment) else None
                if found:
                    yield found
            node, start = node.next.get(segment) if stop >= 0 else None, stop + 1


class RuleTrie:
    """Rules by reversed host labels."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            # Longer rules sort higher, then those with the longer host, then 'block' above 'allow'.
            node.setdefault(None, Paths()).add(path, (len(host) + len(path), len(host), verdict, host + path))

    def sections(self, host: str) -> list[Paths]:
        """The path rules of ``host`` and of all domains above it."""
        found, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found.append(node[None])
        return found

    def longest(self, hosts: pd.Series, paths: pd.Series) -> list[tuple | None]:
        known = {host: self.sections(host) for host in hosts.unique()}
        return [max((m for section in known[host] for m in section.matches(path)), default=None)
                for host, path in zip(hosts, paths)]


def _lookup(spark: SparkSession, rules: list[tuple]) -> Column:
    """The longest of the rules that fits ``_host`` and ``_path``, as a MATCH; NULL if none does."""
    trie = spark.sparkContext.broadcast(rules)

    @F.pandas_udf(MATCH)
    def longest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compiled = RuleTrie(trie.value)
        for hosts, paths in batches:
            none = (None,) * 4
            yield pd.DataFrame([m or none for m in compiled.longest(hosts, paths)],
                               columns=["length", "host_length", "verdict", "rule"]).astype(
                                   {"length": "Int32", "host_length": "Int32"})

    return longest("_host", "_path")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", into: str = "filter", default: str = "allow") -> DataFrame:
    """``pages`` with a column ``into``: the host and path of each address, the longest rule that fits, and its verdict.

    A rule (``host``, ``path``, ``verdict`` allow or block) fits its host and all subdomains where
    the address's path starts with the rule's.  The longest host and path together win; of equally
    long ones that with the longer host; a rule listed both ways blocks.  Addresses without a fitting
    rule get ``default`` and a NULL rule, as do NULL addresses and texts without ``://``, whose host and
    path are empty.  Rules without a host fit nothing; a NULL path is empty and fits every path.
    Only A-Z are lower-cased, and only in hosts.  A column named ``into`` is replaced; others stay.
    """
    spark = pages.sparkSession
    address = F.coalesce(F.col(url), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(address, parts, 1), UPPER, LOWER)
    rules = saved(rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
                  .where("host <> '' and verdict is not null").distinct(), "url-rules")
    blocks = max(1, -(-rules.count() // BLOCK_RULES))
    dealt = F.pmod(F.xxhash64("host", "path"), F.lit(blocks))
    out = pages.select(F.struct(*pages.columns).alias("_page"), host.alias("_host"), F.regexp_extract(address, parts, 2).alias("_path"),
                       F.lit(None).cast(f"struct<{MATCH}>").alias("_match"))
    for block in range(blocks):
        found = _lookup(spark, [tuple(r) for r in rules.where(dealt == block).collect()])
        # Separate columns keep the lookup from running more than once per row.
        out = out.withColumn("_found", found).withColumn("_match", F.greatest("_match", "_found")).drop("_found")
        if block < blocks - 1:
            out = saved(out, "url-matches")
    judged = F.struct(F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_match.rule").alias("rule"),
                      F.coalesce("_match.verdict", F.lit(default)).alias("verdict"))
    return out.select(*[F.col("_page")[c].alias(c) for c in pages.columns if c != into], judged.alias(into))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages the corpus takes, by the sections of sites listed in SITE_RULES."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(SITE_RULES, RULE)).select("page_id", "filter.*")
