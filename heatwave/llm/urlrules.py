"""URL rules by a sorted sweep over reversed hosts.

A rule names a host and a path prefix and fits that host and its subdomains.
With a host's labels reversed (``org.example.``), all hosts below a rule's
host lie side by side, in an interval that starts at the rule's own key.
URLs and rules are dealt out by ranges of this key and sorted; one pass over
each range keeps a stack of the hosts whose intervals are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL = r"^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, A-Z as a-z; empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)" + URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)" + URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a character that sorts
    before all others, so that a host's subdomains follow it directly."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


class _OpenHosts:
    """The stack of rule hosts that the current key lies below."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []

    def advance(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, set()))
        paths, sizes = self.stack[-1][1:]
        paths[path] = max(paths.get(path, ("", "")), (rule, verdict), key=lambda r: (r[1], r[0]))
        sizes.add(len(path))

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best, length = (None, None), -1
        for _, paths, sizes in reversed(self.stack):
            for size in sorted(sizes, reverse=True):
                found = paths.get(path[:size]) if size <= len(path) else None
                if found:
                    if len(found[0]) > length:
                        best, length = found, len(found[0])
                    break
        return best


def judged_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """Find the longest rule for each URL.

    ``urls`` holds ``id``, ``host`` and ``path``; ``rules`` holds ``host``,
    ``path`` and ``verdict``.  Returns ``id``, ``host``, ``path``, ``rule`` (the
    rule's host and path, or null) and ``verdict`` (``default`` without a
    rule).  Length counts the host and path together; of rules for the same
    host and path, the verdict that sorts last holds.  Repeated rows are each
    judged; null hosts and paths count as empty.
    """
    spark = urls.sparkSession
    urls = urls.select("id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("host", "path")])
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn("salt", F.xxhash64("id", "path"))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(urls, ranges)
    low = _range_of(bounds, F.col("key"), F.col("salt"))
    rules = rules.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("host", "path")], "verdict")
    rules = rules.withColumn("key", host_key(F.col("host")))
    first = _range_of(bounds, F.col("key"), F.lit(-(1 << 63)))
    last = _range_of(bounds, F.concat("key", F.lit("\U0010ffff")), F.lit((1 << 63) - 1))
    rows = urls.select(low.alias("range"), "key", F.lit(1).alias("kind"), "id", "host", "path",
                       F.lit(None).cast("string").alias("verdict"))
    rows = rows.unionByName(rules.select(
        F.explode(F.sequence(first, last)).alias("range"), "key", F.lit(0).alias("kind"),
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path", "verdict"))
    id_type = urls.schema["id"].dataType.simpleString()

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hosts = None, _OpenHosts()
        for frame in frames:
            found = []
            for place, key, kind, host, path, verdict in zip(
                    *(frame[c] for c in ("range", "key", "kind", "host", "path", "verdict"))):
                if place != current:
                    current, hosts = place, _OpenHosts()
                hosts.advance(key)
                if kind:
                    found.append(hosts.longest(path))
                else:
                    hosts.add(key, path, host + path, verdict)
            out = frame.loc[frame["kind"] == 1, ["id", "host", "path"]]
            yield out.assign(rule=[r for r, _ in found], verdict=[v or default for _, v in found])

    dealt = rows.repartition(ranges, "range").sortWithinPartitions("range", "key", "kind")
    return dealt.mapInPandas(sweep, f"id {id_type}, host string, path string, rule string, verdict string")


def _bounds(urls: DataFrame, ranges: int, per_range: int = 20) -> list[tuple[str, int]]:
    """Keys that cut the URLs into ranges of about equal size.

    They come from a bounded number of keys, picked by hash.  They decide
    only which task judges a URL.
    """
    picked = (urls.select("key", "salt").orderBy(F.xxhash64("salt")).limit(ranges * per_range)
              .orderBy("key", "salt").collect())
    step = max(1, len(picked) // ranges)
    return [(r[0], r[1]) for r in picked[step::step]]


def _range_of(bounds: list[tuple[str, int]], key: Column, salt: Column) -> Column:
    """Number of bounds at or below (key, salt)."""
    if not bounds:
        return F.lit(0)
    table = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(s).cast("bigint").alias("s")) for k, s in bounds])
    return F.size(F.filter(table, lambda b: b <= F.struct(key.alias("k"), salt.cast("bigint").alias("s"))))
