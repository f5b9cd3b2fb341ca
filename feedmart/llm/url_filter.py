"""URL filter with exact membership from a cascade of Bloom filters.

The first filter encodes the listed keys.  The keys of the corpus that it takes for
listed by mistake go into a second filter, the listed keys that this one hits into a
third, and so on until nobody is mistaken.  For every key of the corpus the number of
filters it passes then tells exactly whether it is listed, without a join.

A cascade takes a number of bits in proportion to the listed keys and to the logarithm
of the corpus's keys per listed key, so it stays small beside the corpus and is
shipped to every task.

Defined results for odd input: a null url, or one without ``://``, has an empty host and
path; nothing listed means that everything is allowed; repeated rows are repeated in the
result; extra columns are ignored.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import materialised

#: Keys that one task tests; the sets shrink from level to level, and their tasks with them.
KEYS_PER_TASK = 10_000


class Filter(NamedTuple):
    n_bits: int
    n_hashes: int
    words: np.ndarray

    def hit(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        a, b, out = np.mod(h1, self.n_bits), np.mod(h2, self.n_bits), np.ones(len(h1), bool)
        for j in range(self.n_hashes):
            at = (a + j * b) % self.n_bits
            out &= (self.words[at >> 5] >> (at & 31)) & 1 == 1
        return out


class Cascade(NamedTuple):
    levels: list[Filter]

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """A key is listed when it stops at a filter of odd place, counted from 0, or
        passes an odd number of filters in all."""
        passed, alive = np.zeros(len(h1), np.int64), np.ones(len(h1), bool)
        for level in self.levels:
            alive &= level.hit(h1, h2)
            passed += alive
        return passed % 2 == 1


def _fit_filter(keys: DataFrame, n_keys: int, rate: float, place: int) -> Filter:
    """A filter over ``keys`` (h1, h2) with about ``rate`` false positives; its words
    are made by aggregation, so the driver receives the filter and never the keys.  Sizes differ from
    ``place`` to ``place`` in the cascade, so keys that meet in one filter part in another."""
    n_hashes = max(1, round(math.log2(1 / rate)))
    n_bits = max(64, math.ceil(n_keys * n_hashes / math.log(2))) + place
    at = (F.pmod("h1", F.lit(n_bits)) + F.col("j") * F.pmod("h2", F.lit(n_bits))) % n_bits
    words = (keys.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(n_hashes - 1)))).withColumn("at", at)
             .groupBy(F.shiftright("at", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 31 as int))")).alias("bits")).toPandas())
    out = np.zeros(n_bits // 32 + 1, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return Filter(n_bits, n_hashes, out)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Both tables have key hashes (h1, h2); ``universe`` holds every key that will
    ever be asked for and may repeat keys and contain listed ones."""
    marked = materialised(universe.select("h1", "h2", F.lit(0).alias("listed"))
                          .unionByName(listed.select("h1", "h2", F.lit(1).alias("listed")))
                          .groupBy("h1", "h2").agg(F.max("listed").alias("listed")))
    inside, outside = marked.filter("listed = 1"), marked.filter("listed = 0")
    n_inside, n_outside = inside.count(), outside.count()
    levels: list[Filter] = []
    while n_inside:
        rate = min(0.5, n_inside * math.sqrt(0.5) / max(1, n_outside)) if not levels else 0.5
        level = _fit_filter(inside, n_inside, max(rate, 1e-12), len(levels))
        levels.append(level)
        tested = outside.coalesce(n_outside // KEYS_PER_TASK + 1)
        mistaken = materialised(tested.filter(_tester(level)("h1", "h2")))
        inside, n_inside, outside, n_outside = mistaken, mistaken.count(), inside, n_inside
    return Cascade(levels)


def _tester(level: Filter):
    @F.pandas_udf("boolean")
    def hit(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(level.hit(h1.to_numpy(np.int64), h2.to_numpy(np.int64)))
    return hit


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key that could list a url, longest first: the host or a domain above it,
    followed by the first characters of the path, for each length that keys have."""
    parts = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    none = F.array().cast("array<string>")

    def with_path(n: int) -> Column:
        start = F.substring(path, 1, n)
        return F.when(F.length(path) >= n, F.transform(domains, lambda d: F.concat(d, start))).otherwise(none)

    keys = F.concat(*[with_path(n) for n in path_lengths])
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("order"), k.alias("key"))))
    return F.when(F.length(host) > 0, F.transform(ordered, lambda x: x["key"])).otherwise(none)


def _first_listed(cascade: Cascade):
    """Place (from 1) of the first listed key among a url's candidates; 0 if none."""
    @F.pandas_udf("int")
    def first(h1: pd.Series, h2: pd.Series) -> pd.Series:
        sizes = h1.map(len).to_numpy()
        out = np.zeros(len(h1), np.int32)
        if sizes.sum():
            found = np.flatnonzero(cascade.contains(np.concatenate(h1.to_list()).astype(np.int64),
                                                    np.concatenate(h2.to_list()).astype(np.int64)))
            starts = np.cumsum(sizes) - sizes
            rows = np.searchsorted(starts + sizes, found, side="right")
            out[rows[::-1]] = (found - starts[rows] + 1)[::-1]
        return pd.Series(out)
    return first


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rules`` maps keys (a host, then the start of a path) to allow or block; the longest
    that fits decides.  Where none fits, a page is blocked when its host or a domain
    above it is in ``blocked_hosts`` (column host)."""
    spark = pages.sparkSession
    lengths = sorted({0, *(len(k) - len(k.split("/")[0]) for k in rules)})
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = materialised(keyed.select(F.explode("keys").alias("key")).distinct().select(*_hashes(F.col("key"))))
    named = spark.createDataFrame([(k,) for k in rules], "key string")
    in_rules = build_cascade(named.select(*_hashes(F.col("key"))), universe)
    in_hosts = build_cascade(blocked_hosts.select(*_hashes(F.col("host"))), universe)

    hashed = keyed.select("page_id", "host", "path", "keys",
                          F.transform("keys", lambda k: F.xxhash64(k)).alias("h1"),
                          F.transform("keys", lambda k: F.xxhash64(k, F.lit(1))).alias("h2"))
    placed = hashed.select("page_id", "host", "path",
                           F.get("keys", _first_listed(in_rules)("h1", "h2") - 1).alias("rule"),
                           _first_listed(in_hosts)("h1", "h2").alias("listed"))
    actions = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]).cast("map<string,string>")
    otherwise = F.when(F.col("listed") > 0, "block").otherwise("allow")
    return placed.select("page_id", "host", "path", "rule", F.coalesce(F.try_element_at(actions, F.col("rule")), otherwise).alias("verdict"))


def suspect_hosts(pages: DataFrame, terms: list[str]) -> DataFrame:
    """The corpus's hosts that carry one of ``terms`` as a whole part of their name,
    parts being divided by dots and hyphens."""
    host, _ = split_url(F.col("url"))
    return (pages.select(host.alias("host")).distinct()
            .filter(F.arrays_overlap(F.split("host", "[.-]"), F.array(*[F.lit(t) for t in terms]))))
