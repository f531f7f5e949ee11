"""Allow and block rules for page addresses.

Listed addresses are kept in canonical form, host and path prefix. A page's address can match
many of them (each parent domain, each listed prefix length), so its possible keys first pass a
blocked Bloom filter of the list: a table of 256-bit blocks, in which one row answers for a
key. Only keys that may be listed go on to an exact join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.readers import read_table

#: (host, path, verdict): the rules of the page job.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Blocks of the filter: at most 65,536 rows of 40 bytes, however long the list. Up to about a
#: million addresses, less than one key in a hundred passes wrongly; beyond, more do, at the
#: cost of a larger exact join and never of a wrong result.
FILTER_BLOCKS = 65_536
_WORDS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(FILTER_BLOCKS))


def _bits(host: Column, path: Column) -> list[Column]:
    """One bit in each 64-bit word of a block."""
    h = F.xxhash64(path, host, F.lit(1))
    places = [F.pmod(F.shiftrightunsigned(h, 6 * k), F.lit(64)).cast("int") for k in range(_WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places]


def blocked_bloom_filter(rules: DataFrame) -> DataFrame:
    """``(block, w0, ... w3)``: the filter of all ``(host, path)`` of ``rules``."""
    bits = [b.alias(f"w{k}") for k, b in enumerate(_bits(F.col("host"), F.col("path")))]
    keys = rules.select(_block(F.col("host"), F.col("path")).alias("block"), *bits)
    return keys.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(_WORDS)])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing such columns).

    ``rules`` has ``(host, path, verdict)``, one row a key. A rule fits its host and all
    subdomains if the address's path starts with the rule's; the longest rule wins, and the
    longer host among equals. Without a fitting rule, ``rule`` is NULL and the verdict is
    ``default``. A NULL address, or one without ``://``, has an empty host and path.
    """
    named = ("host", "path", "rule", "verdict")
    data = [c for c in pages.columns if c not in named]
    parsed = pages.withColumns({"_host": url_host(F.col(url_col)), "_path": url_path(F.col(url_col))})
    parsed = parsed.select(*data, F.col("_host").alias("host"), F.col("_path").alias("path"))

    listed = rules.select("host", "path", "verdict")
    lengths = listed.select(F.length("path").alias("n")).agg(F.collect_set("n").alias("lengths"))
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    keys = (
        parsed.where("host != ''")
        .select("host", "path")
        .distinct()
        .join(F.broadcast(lengths))  # one row: the distinct lengths of listed paths
        .select("host", "path", F.explode(parents).alias("key_host"), "lengths")
        .select("host", "path", "key_host", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("n"))
        .select("host", "path", "key_host", F.expr("substring(path, 1, n)").alias("key_path"))
    )
    probe = [F.col(f"w{k}").bitwiseAND(b) == b for k, b in enumerate(_bits(F.col("key_host"), F.col("key_path")))]
    possible = keys.withColumn("block", _block(F.col("key_host"), F.col("key_path"))).join(
        F.broadcast(blocked_bloom_filter(listed)), "block"
    )
    for fits in probe:
        possible = possible.where(fits)
    exact = possible.join(
        listed.select(F.col("host").alias("key_host"), F.col("path").alias("key_path"), "verdict"),
        ["key_host", "key_path"],
    )
    rule = F.concat("key_host", "key_path")
    best = exact.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule), F.length("key_host"), rule.alias("rule"), F.col("verdict").alias("verdict"))).alias("best")
    )
    best = best.select("host", "path", "best.rule", "best.verdict")
    return parsed.join(best, ["host", "path"], "left").select(
        *data, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page's address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
