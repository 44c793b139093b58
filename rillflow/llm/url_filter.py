"""URL allow and block lists as a sort-merge range join.

A host's canonical key is its labels in reverse, so that a domain and all its
subdomains lie next to each other: a rule's host becomes the interval of keys
that begin with it.  Hosts and rules are sorted by key and merged in one sweep
that keeps the rules whose intervals are open on a stack, the most specific on
top.  Rules are sent out in blocks of ``BLOCK_RULES``; a longer list makes more
passes over the pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_RULES = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """One list entry: it fits its host and all subdomains, for paths that begin with its path."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first "://" and the path, query or fragment, with A-Z as a-z; empty without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def sweep(hosts: Iterable[str], rules: list[tuple[str, list[tuple[str, str, str]]]]) -> Iterator[tuple[str, list[tuple[str, str, str]]]]:
    """Each host with the (path, rule, verdict) entries that cover it, the longest host and path first.

    ``rules`` holds (key, entries with the longest path first), sorted by key.
    """
    stack: list[tuple[str, list[tuple[str, str, str]]]] = []
    at = 0
    for key, host in sorted((canonical_key(h), h) for h in hosts):
        while at < len(rules) and rules[at][0] <= key:
            while stack and not rules[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(rules[at])
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        yield host, [entry for _, entries in reversed(stack) for entry in entries]


def _matcher(shared, out: pa.Schema):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = shared.value
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            known, verdicts = batch.column("rule").to_pylist(), batch.column("verdict").to_pylist()
            cover = dict(sweep(set(hosts), rules))
            for i, (host, path) in enumerate(zip(hosts, paths)):
                best = next((e for e in cover[host] if path.startswith(e[0])), None)
                if best and (known[i] is None or _specific(best[1]) > _specific(known[i])):
                    known[i], verdicts[i] = best[1], best[2]
            rest = [batch.column(n) for n in batch.schema.names if n not in ("rule", "verdict")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(known, pa.string()), pa.array(verdicts, pa.string())], schema=out)
    return match


def _specific(rule: str) -> tuple[int, int]:
    """Longer hosts come before longer paths."""
    return len(rule.split("/", 1)[0]), len(rule)


def filter_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow",
                keep: list[str] | None = None) -> DataFrame:
    """Add host, path, rule and verdict to every page.

    The most specific rule wins: the longest host, then the longest path.  A
    page that no rule fits, with a null url or without a host has a null rule
    and the ``default`` verdict.  Of rules for the same host and path the last
    one holds.  All columns of ``pages`` stay, or those named in ``keep``;
    columns with the new names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    entries = {(r.host, r.path): r.verdict for r in rules}
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for (host, path), verdict in entries.items():
        by_host.setdefault(host, []).append((path, host + path, verdict))
    ordered = sorted((canonical_key(h), sorted(e, key=lambda x: (-len(x[0]), x[0]))) for h, e in by_host.items())
    kept = [c for c in (keep or pages.columns) if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                          F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    schema = T.StructType([*(pages.schema[c] for c in kept), *(T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict"))])
    for lo in range(0, len(ordered), BLOCK_RULES):
        shared = pages.sparkSession.sparkContext.broadcast(ordered[lo:lo + BLOCK_RULES])
        judged = judged.mapInArrow(_matcher(shared, to_arrow_schema(schema)), schema)
    return judged


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, SITE_RULES, keep=["page_id"])


PAGE_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
ruled AS (
  SELECT *, '.' || host AS dotted,
         CASE WHEN dotted LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
              WHEN dotted LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
              WHEN dotted LIKE '%.net' AND path LIKE '/%' THEN 'net/'
              WHEN dotted LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/' END AS rule
  FROM parts)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""
