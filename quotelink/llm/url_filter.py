"""URL filtering by host and path rules held in a sorted digest array.

The rules become an array of 64-bit xxhash keys in ascending order beside their
full strings. Spark ships the two files to every executor once; Python workers map
them into memory, so all workers of a machine share one copy. Each URL is expanded
into the keys of the rules that could fit it, all keys of a batch are found by one
binary search, and the stored strings rule out collisions.

NULL URLs and URLs without ``://`` have an empty host and path and fit no rule.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.sources.tables import load_table


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def ship_rules(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Write the digest array of ``rules`` and send it to all executors; returns its name.

    A rule takes 16 bytes and its text. A repeated host and path keeps its last verdict.
    """
    texts = {(r.host + r.path).encode(): r for r in rules}
    order = sorted((xxhash.xxh64_intdigest(t), t) for t in texts)
    keys = np.array([k for k, _ in order], np.uint64)
    stored = [t + b"\t" + texts[t].verdict.encode() for _, t in order]
    ends = np.cumsum([0, *map(len, stored)]).astype(np.int64)
    blob = b"".join(stored)
    name = f"url-rules-{hashlib.sha256(blob).hexdigest()[:16]}"
    folder = os.path.realpath(tempfile.mkdtemp(prefix="url-rules-"))
    depths = np.unique([len(r.path.encode()) for r in texts.values()]).astype(np.int64)
    with open(os.path.join(folder, name), "wb") as f:
        for part in (np.array([len(keys), len(depths)], np.int64), depths, ends, keys):
            f.write(part.tobytes())
        f.write(blob)
    if name not in {os.path.basename(p) for p in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(os.path.join(folder, name))
    return name


class RuleIndex:
    """A memory-mapped digest array."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, n_depths = data[:16].view(np.int64).tolist()
        at = 16 + 8 * n_depths
        self.depths = data[16:at].view(np.int64).tolist()
        self.ends = data[at : at + 8 * (n + 1)].view(np.int64)
        at += 8 * (n + 1)
        self.keys = data[at : at + 8 * n].view(np.uint64)
        self.text = data[at + 8 * n :]

    def stored(self, i: int) -> tuple[bytes, str]:
        text, verdict = self.text[self.ends[i] : self.ends[i + 1]].tobytes().rsplit(b"\t", 1)
        return text, verdict.decode()

    def find(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The longest fitting rule and its verdict for each URL, or None."""
        wanted, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            name, way = host.encode(), path.encode()
            suffixes = [name] + [name[k + 1 :] for k, c in enumerate(name) if c == 46]
            for depth in self.depths:
                if depth <= len(way):
                    wanted += [s + way[:depth] for s in suffixes]
                    owner += [i] * len(suffixes)
        best: list[tuple[int, bytes, str] | None] = [None] * len(hosts)
        if wanted and len(self.keys):
            digests = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
            first = np.searchsorted(self.keys, digests, "left")
            last = np.searchsorted(self.keys, digests, "right")
            for k in np.flatnonzero(last > first).tolist():
                for at in range(first[k], last[k]):
                    text, verdict = self.stored(at)
                    held = best[owner[k]]
                    if text == wanted[k] and (held is None or len(text) > held[0]):
                        best[owner[k]] = (len(text), text, verdict)
        return [b and (b[1].decode(), b[2]) for b in best]


@lru_cache(maxsize=4)
def rule_index(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased, with any port) and path of a URL column."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` (or NULL) and a ``verdict``.

    Of the other columns, those with one of these names are replaced. URLs that fit
    no rule get the verdict ``otherwise``.
    """
    name = ship_rules(pages.sparkSession, rules)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = rule_index(name).find(hosts.to_pylist(), paths.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array([f and f[0] for f in found], pa.string()), pa.array([f[1] if f else otherwise for f in found], pa.string())],
            ["rule", "verdict"],
        )

    host, path = url_parts(F.col(url))
    judged = pages.select("*", F.struct(host.alias("h"), path.alias("p")).alias("_parts"))
    judged = judged.withColumn("_judged", judge("_parts.h", "_parts.p"))
    return judged.withColumns({
        "host": F.col("_parts.h"), "path": F.col("_parts.p"),
        "rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict"),
    }).drop("_parts", "_judged")


CRAWL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the crawl rules let in, with the rule that decided."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
