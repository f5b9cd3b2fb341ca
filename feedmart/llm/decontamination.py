"""Find benchmark items in a corpus by greedy string tiling.

A document and an item that share a run of ``least`` words are compared.  The longest
run of words that both have and that is not yet marked on either side is marked, again
and again, until no run of ``least`` words is left.  The marked share of the item is
its coverage.  As runs may lie in any order, a passage whose sentences were moved around
is found as well.

Runs are found with a rolling hash over word numbers (Karp-Rabin) and confirmed word by
word.  Words are compared in lower case, without punctuation.

The corpus is neither shuffled nor joined: the items are the stated query set, sent to all
tasks in blocks of bounded size.

Defined results for odd input: null and empty texts match nothing; items shorter than
``least`` words are matched only as a whole; repeated rows are judged alike; null item ids
are kept; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 16 << 20

LEAKS = "array<struct<item_id:bigint,coverage:double,n_tiles:int,first_word:int>>"
_WORDS = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every window of ``size`` numbers."""
    n = len(numbers) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    x, out = numbers.astype(np.uint64) + np.uint64(1), np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + x[i:i + n]
    return out ^ (out >> np.uint64(29))


def tile(doc: np.ndarray, item: np.ndarray, at_doc: np.ndarray, at_item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in doc, start in item, length) from the seeds: places where
    windows of ``least`` words agree.  Seeds that follow each other on a diagonal form one
    run; marking a run removes the seeds that touch it."""
    same = np.all(np.stack([doc[at_doc + k] == item[at_item + k] for k in range(least)]), axis=0)
    at_doc, at_item = at_doc[same], at_item[same]
    tiles = []
    while len(at_doc):
        order = np.lexsort((at_doc, at_doc - at_item))
        at_doc, at_item = at_doc[order], at_item[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(at_doc) != 1) | (np.diff(at_item) != 1)])
        length = np.diff(np.r_[starts, len(at_doc)]) + least - 1
        longest, free = length.max(), np.ones(len(at_doc), bool)
        for s in starts[length == longest]:
            if free[s:s + longest - least + 1].all():
                d, i = int(at_doc[s]), int(at_item[s])
                tiles.append((d, i, int(longest)))
                free &= ((at_doc + least <= d) | (at_doc >= d + longest)) & ((at_item + least <= i) | (at_item >= i + longest))
        at_doc, at_item = at_doc[free], at_item[free]
    return tiles


class ItemBlock:
    """A block of benchmark items, indexed by the hashes of their windows."""

    def __init__(self, items: list[tuple[int | None, str | None]], least: int):
        self.numbers: dict[str, int] = {}
        self.items, self.least = [], least
        hashes, owners, places = {}, {}, {}
        for item_id, text in items:
            words = _WORDS.findall((text or "").lower())
            if not words:
                continue
            x = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64)
            size = min(least, len(x))
            h = window_hashes(x, size)
            hashes.setdefault(size, []).append(h)
            owners.setdefault(size, []).append(np.full(len(h), len(self.items)))
            places.setdefault(size, []).append(np.arange(len(h)))
            self.items.append((item_id, x))
        self.index = {}
        for size in hashes:
            h = np.concatenate(hashes[size])
            order = np.argsort(h, kind="stable")
            self.index[size] = h[order], np.concatenate(owners[size])[order], np.concatenate(places[size])[order]

    def leaks(self, text: str | None, coverage: float) -> list[tuple]:
        """(item_id, coverage, tiles, first word) for every item covered enough."""
        words = _WORDS.findall((text or "").lower())
        get = self.numbers.get
        doc = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        out = []
        for size, (known, owners, places) in self.index.items():
            h = window_hashes(doc, size)
            low = np.searchsorted(known, h, "left")
            hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == h)
            if not len(hit):
                continue
            low, high = low[hit], np.searchsorted(known, h[hit], "right")
            n = high - low
            seeds = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            at_doc, owner, place = np.repeat(hit, n), owners[seeds], places[seeds]
            for k in np.unique(owner):
                item_id, item = self.items[k]
                mine = owner == k
                tiles = tile(doc, item, at_doc[mine], place[mine], size)
                share = sum(t[2] for t in tiles) / len(item)
                if tiles and share >= coverage:
                    out.append((item_id, share, len(tiles), min(t[0] for t in tiles)))
        return out


def find_leaks(text: Column, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> Column:
    """The benchmark items (item_id, text) that a text covers to at least ``coverage``."""
    sized = benchmark.select("item_id", "text")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = math.ceil(total / BLOCK_CHARS)
    found = []
    for k in range(n_blocks):
        rows = sized.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).distinct().collect()
        found.append(_searcher(ItemBlock([tuple(r) for r in rows], least), coverage)(text))
    return F.concat(*found) if found else F.array().cast(LEAKS)


def _searcher(block: ItemBlock, coverage: float):
    @F.pandas_udf(LEAKS)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("item_id", "coverage", "n_tiles", "first_word"), x)) for x in block.leaks(t, coverage)]
                             for t in batch], index=batch.index, dtype=object)
    return search


def leak_report(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return (docs.select("doc_id", find_leaks(F.col("text"), benchmark, least, coverage).alias("leaks"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("searched"))
    return (packed.withColumn("leaks", find_leaks(F.col("searched"), benchmark, least, coverage))
            .filter(F.size("leaks") == 0).select("row.*"))
