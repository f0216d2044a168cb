"""Address filters: rules for hosts and paths, and an exact list of blocked hosts.

The list is a cascade of Bloom filters.  The first level encodes the listed keys.
The second encodes the other keys of the corpus that the first wrongly lets through,
the third those listed keys that the second wrongly holds, and so on until no error is
left.  All keys of the corpus were tried, so the answers for them are exact, and pages are
filtered by an expression over a few small bit arrays, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import materialize

#: Bits for each key of a level, and of a level at most.  Fewer bits make more levels, not errors.
BITS_PER_KEY = 10
MOST_BITS = 1 << 27
HASHES = 4

#: Words in host names of shops, betting, adverts and the like, which are blocked by default.
BLOCKED_WORDS = ("pills", "casino", "bets", "adult", "spam", "ads")

Rule = tuple[str, str, str]  #: verdict, host, path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty if it has no ``://`` or is null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def domains(host: Column) -> Column:
    """A host and all domains above it: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


class FilterCascade:
    """Exact membership of keys of a known universe in a listed part of it."""

    def __init__(self, keys: DataFrame):
        """``keys`` has each ``key`` of the universe once, and whether it is ``listed``."""
        keys = materialize(keys)
        self._levels: list[tuple[DataFrame, int]] = []
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        left = inside.count()
        while left:
            bits = 64
            while bits < min(MOST_BITS, BITS_PER_KEY * left):
                bits *= 2
            self._levels.append((self._encode(inside, bits, len(self._levels)), bits))
            wrong = materialize(outside.where(self._holds(F.col("key"), len(self._levels) - 1)))
            inside, outside, before, left = wrong, inside, left, wrong.count()
            if len(self._levels) > 4 and left >= before and bits == MOST_BITS:
                raise ValueError("the levels do not shrink: raise MOST_BITS")

    @staticmethod
    def _places(key: Column, level: int, bits: int) -> list[Column]:
        return [F.xxhash64(key, F.lit(level), F.lit(k)).bitwiseAND(F.lit(bits - 1)) for k in range(HASHES)]

    def _encode(self, keys: DataFrame, bits: int, level: int) -> DataFrame:
        """One row with the level's bits, 64 in each element of an array."""
        at = keys.select(F.explode(F.array(*self._places(F.col("key"), level, bits))).alias("at"))
        words = at.select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bits"))
        empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        words = words.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
        return materialize(row.select(F.transform("words", lambda w: w["bits"]).alias("bits")))

    def _holds(self, key: Column, level: int) -> Column:
        row, bits = self._levels[level]
        words, found = row.scalar(), F.lit(True)
        for at in self._places(key, level, bits):
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(len(self._levels) % 2 == 1)
        for level in reversed(range(len(self._levels))):
            found = F.when(self._holds(key, level), found).otherwise(F.lit(level % 2 == 1))
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``: ``allow`` or ``block``.

    A rule fits its host and all subdomains, if the path starts with the rule's.  The
    longest rule that fits decides.  Without one (``rule`` is null), a page is blocked if
    its host or a domain above it is in ``blocked``, a table with a column ``host``.  The new
    columns replace others of the same names.  A null address has an empty host.
    """
    host, path = split_url(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    above = judged.select("host").distinct().select("host", F.explode(domains(F.col("host"))).alias("domain"))
    listed = blocked.select(F.col("host").alias("domain"), F.lit(True).alias("listed")).distinct()
    cascade = FilterCascade(above.join(listed, "domain", "left").groupBy(F.col("host").alias("key")).agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed")))

    rule, verdict = F.lit(None).cast("string"), F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
    for what, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == domain) | F.col("host").endswith(f".{domain}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, domain + start).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return judged.withColumns({"rule": rule, "verdict": verdict})


def hosts_with_words(pages: DataFrame, words: Sequence[str] = BLOCKED_WORDS, url_col: str = "url") -> DataFrame:
    """Hosts of ``pages`` with one of the words between dots and hyphens of their name."""
    hosts = pages.select(split_url(F.col(url_col))[0].alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))


def pages_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the addresses of all pages."""
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules, hosts_with_words(pages)).select("page_id", "host", "path", "rule", "verdict")
