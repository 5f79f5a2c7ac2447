"""URL rules as a cascade of Bloom filters, tested without a join.

A rule names a host and the start of a path. Every URL yields a few keys (its
host's parent domains with the start of its path), and the first filter holds
the rules' keys. All keys of the corpus are known, so the keys that the filter
takes by mistake are known too: they go into a second filter, the rules' keys
that this one takes by mistake into a third, and so on until a level makes no
mistake. Walking the levels then decides membership exactly for every key of
the corpus, and the levels stay about as small as the list of rules.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.llm.shared import cut, lower_ascii

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url) -> Column:
    """Host of a URL, A-Z lower-cased; empty if the URL is null or has no ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def url_path(url) -> Column:
    """Path of a URL, without query and fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


class Bloom:
    """A Bloom filter as an array of 64-bit words, built and tested by column expressions."""

    def __init__(self, keys: DataFrame, n: int, bits_per_key: float, seed: int = 0):
        self.seed = seed
        self.words = max(1, math.ceil(n * bits_per_key / 64))
        self.hashes = max(1, round(bits_per_key * math.log(2)))
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("at"))
        set_bits = (places.groupBy(F.shiftright("at", 6).alias("word"))
                    .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).collect())
        held = {r["word"]: r["bits"] for r in set_bits}
        self.bits = F.split(F.lit(" ".join(str(held.get(k, 0)) for k in range(self.words))), " ").cast("array<long>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(k), F.lit(self.seed)), F.lit(self.words * 64)) for k in range(self.hashes)]

    def has(self, key: Column) -> Column:
        return reduce(Column.__and__, [F.getbit(F.get(self.bits, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
                                       for at in self._places(key)])


class Cascade:
    """Exact membership of the corpus's keys in a short list."""

    def __init__(self, listed: DataFrame, universe: DataFrame, n_universe: int):
        """``listed`` and ``universe`` have one column, key; ``universe`` may repeat keys."""
        listed = cut(listed.distinct())
        held, others, n = listed, universe, listed.count()
        bits = max(2.0, math.log2(max(2, n_universe) / max(1, n)) / math.log(2))
        self.levels = []
        while n:
            self.levels.append(Bloom(held, n, bits, len(self.levels)))  # with hashes of its own, or keys that collide once would at every level
            mistaken = others.where(self.levels[-1].has(F.col("key"))).distinct()
            if len(self.levels) == 1:
                mistaken = mistaken.join(listed, "key", "left_anti")
            held, others = cut(mistaken), held
            n, bits = held.count(), bits if len(self.levels) % 2 == 0 else 3.0

    def has(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first level that lacks it decides, by whether it held listed keys."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for k in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[k].has(key), answer).otherwise(F.lit(k % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (column url).

    ``rules`` are (verdict, host, path): a rule fits its host and all subdomains
    where the URL's path starts with its own. The longest fitting rule decides,
    of two equally long ones that with the longer host; ``rule`` is its host and
    path. Where none fits, ``rule`` is null and the verdict is ``otherwise``.
    Null urls and texts without ``://`` have no host and fit no rule. Columns
    of the same names are replaced.
    """
    spark = pages.sparkSession
    marked = pages.withColumn("host", url_host("url")).withColumn("path", url_path("url"))
    if not rules:
        return marked.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(otherwise))
    shapes = sorted({(len(h) + len(p), len(h), h.count(".") + 1, len(p)) for _, h, p in rules}, reverse=True)
    keys = [F.when((F.char_length(F.substring_index("host", ".", -labels)) == host) & (F.char_length("path") >= path),
                   F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, path))) for _, host, labels, path in shapes]
    marked = marked.withColumn("__keys", F.filter(F.array(*keys), lambda k: k.isNotNull()))
    universe = marked.select(F.explode("__keys").alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    listed = spark.createDataFrame([(v, h + p) for v, h, p in rules], "verdict string, key string")
    found = {v: Cascade(listed.where(F.col("verdict") == v).select("key"), universe, size) for v in sorted({v for v, _, _ in rules})}
    tried = F.transform("__keys", lambda key: F.struct(key.alias("rule"), _verdict(found, key).alias("verdict")))
    first = F.get(F.filter(tried, lambda t: t["verdict"].isNotNull()), F.lit(0))
    return (marked.withColumn("__first", first).withColumn("rule", F.col("__first.rule"))
            .withColumn("verdict", F.coalesce("__first.verdict", F.lit(otherwise))).drop("__keys", "__first"))


def _verdict(found: dict[str, Cascade], key: Column) -> Column:
    verdict = F.lit(None).cast("string")
    for name, cascade in found.items():
        verdict = F.when(cascade.has(key), F.lit(name)).otherwise(verdict)
    return verdict
