"""Jaccard self-join of documents over word shingles, grouped into components.

Two documents link when the shared part of their shingle sets reaches a threshold.  The
join is size-aware.  Small sets enumerate all pairs of shingles in a short prefix of
their rarest shingles: two linked sets share such a pair.  Large sets, for which the pairs
would be too many, are scanned in inverted lists of single prefix shingles.  The boundary
is the size at which both cost the same; sets just below it take part in both.

Members of a list are compared with one centre first, the set that lacks the fewest of
the rarer shingles.  This joins large groups of near copies by as many comparisons as they
have members.  Only pairs that are still in different components, and whose sizes and
places in the list allow a link, are compared afterwards, so no link is lost.

Defined results for odd input: a document without words has no shingles and links with
nothing; one with fewer words than a shingle has its whole sequence as its only shingle; a
null doc_id takes part in links but never names a component, which is null if all its ids
are; repeated rows are repeated in the result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import broadcast_if_small, materialised

#: Places of the table that counts shingles by hash; it only decides their order.
COUNT_PLACES = 1 << 18
#: Cost of scanning a list of one shingle, in keys enumerated for a small set.
SCAN_COST = 4
#: Parts of a set's profile: how many of its hashes fall into each.
PROFILE = 128
_P = np.uint64(0x9E3779B97F4A7C15)


class Likeness(NamedTuple):
    """``words`` per shingle; documents link from ``num`` / ``den`` on."""

    words: int
    num: int
    den: int

    def least_common(self, n):
        """Smallest overlap of a set of size ``n`` with any set that it links with."""
        return -(-n * self.num // self.den)

    def may_link(self, common: Column, sizes: Column) -> Column:
        return common * (self.num + self.den) >= self.num * sizes

    def boundary(self) -> int:
        """First size at which pairs of prefix shingles cost more than list scans."""
        n = 2
        while (n - self.least_common(n) + 1) / 2 <= SCAN_COST:
            n += 1
        return n


class Shingler:
    """Shingle sets of texts as sorted 64-bit hashes.  Only A-Z are lower-cased, and only
    the space and the controls 9 to 13 divide words, as ``bytes`` does both."""

    MOST_WORDS = 500_000

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > self.MOST_WORDS:
            self.known = {}
        return [self._set((t or "").encode("utf-8", "surrogatepass").lower().split()) for t in texts]

    def _set(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        try:
            codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        except KeyError:
            for w in words:
                if w not in known:
                    known[w] = xxhash.xxh64_intdigest(w)
            codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(codes))
        if not size:
            return codes
        h = np.full(len(codes) - size + 1, size, np.uint64)
        for i in range(size):
            h = (h ^ codes[i:i + len(h)]) * _P
            h ^= h >> np.uint64(31)
        h.sort()
        return h[np.r_[True, h[1:] != h[:-1]]]


def count_shingles(docs: DataFrame, like: Likeness) -> np.ndarray:
    """How often shingles occur in the whole corpus, summed by places of a hash table of
    fixed size."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, total = Shingler(like.words), np.zeros(COUNT_PLACES, np.int64)
        for batch in batches:
            places = [(s % np.uint64(COUNT_PLACES)).astype(np.int64) for s in shingler.sets(batch["text"].tolist())]
            total += np.bincount(np.concatenate([np.zeros(0, np.int64), *places]), minlength=COUNT_PLACES)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    rows = (docs.select("text").mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(COUNT_PLACES, np.int64)
    out[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def signatures(docs: DataFrame, like: Likeness, counts: np.ndarray) -> DataFrame:
    """One row per document: doc_id, row (a hash of id and text), node (a hash of the set),
    n (its size) and the keys of its lists, each with the number of rarer prefix shingles
    that a set sharing just this key cannot have in common.  The profile counts the set's hashes
    by parts.  A task gives keys and profile of equal sets once; the other rows have no keys and
    a null profile."""
    shared, limit = docs.sparkSession.sparkContext.broadcast(counts), like.boundary()
    band = like.least_common(limit)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, often, seen = Shingler(like.words), shared.value, set()
        for batch in batches:
            out = []
            for s in shingler.sets(batch["text"].tolist()):
                n = len(s)
                node = xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if n else None
                keys, missing, profile = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], None
                if n > 1 and node not in seen:
                    seen.add(node)
                    spare = n - like.least_common(n)
                    first = s[np.lexsort((s, often[(s % np.uint64(COUNT_PLACES)).astype(np.int64)]))[:spare + 2]]
                    if n < limit:
                        i, j = np.triu_indices(len(first), 1)
                        keys.append((first[i] ^ (first[j] * _P)) * _P)
                        missing.append(j - 1)
                    if n >= band:
                        keys.append(first[:spare + 1])
                        missing.append(np.arange(spare + 1))
                    parts = np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=PROFILE)
                    profile = parts.astype(np.uint16 if n < 1 << 16 else np.uint32).tobytes()
                out.append((node, n, np.concatenate(keys).view(np.int64), np.concatenate(missing).astype(np.int32), profile))
            node, n, keys, missing, profiles = zip(*out) if out else ((), (), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row": batch["row"], "node": pd.array(node, "Int64"),
                                "n": n, "keys": keys, "missing": missing, "profile": profiles})

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInPandas(
        sign, "doc_id long, row long, node long, n long, keys array<long>, missing array<int>, profile binary")


def shared_lists(signed: DataFrame) -> DataFrame:
    """Members (key, node, n, missing) of all lists with two sets or more, and the list's
    centre.  A list is ordered on disk if need be, never held in memory."""
    entries = signed.select("node", "n", F.explode(F.arrays_zip("keys", "missing")).alias("e")).select(
        F.col("e.keys").alias("key"), "node", "n", F.col("e.missing").alias("missing"))
    order = Window.partitionBy("key").orderBy("missing", "node")
    center = F.struct("node", "n", "missing")
    return (entries.withColumn("center", F.first(center).over(order)).withColumn("before", F.lag("node").over(order))
            .withColumn("after", F.lead("node").over(order))
            .filter((F.col("before").isNull() & F.col("after").isNotNull()) | (F.col("before") != F.col("node")))
            .drop("before", "after"))


def _possible(like: Likeness, n_a: Column, missing_a: Column, n_b: Column, missing_b: Column) -> Column:
    return like.may_link(F.least(n_a - missing_a, n_b - missing_b), n_a + n_b)


def linked(pairs: DataFrame, docs: DataFrame, signed: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, counted exactly.

    Two sets have at most as much in common as their profiles, summed over the smaller count of
    each part, so most pairs are refused by their profiles.  Only the texts of the others are
    read again and moved, one document for each distinct set.  Rows without a profile repeat a
    set of their task and are left out, so a large group of copies never meets in one task."""
    def size(profile: bytes) -> np.ndarray:
        return np.frombuffer(profile, np.uint16 if len(profile) == 2 * PROFILE else np.uint32).astype(np.int64)

    @F.pandas_udf("boolean")
    def possible(x: pd.Series, y: pd.Series) -> pd.Series:
        def test(a: np.ndarray, b: np.ndarray) -> bool:
            return np.minimum(a, b).sum() * (like.num + like.den) >= like.num * (a.sum() + b.sum())
        return pd.Series([test(size(a), size(b)) for a, b in zip(x, y)], dtype=bool)

    first = signed.filter("profile is not null").select("node", "row", "profile")
    pairs = materialised(pairs.distinct())
    named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    profiles = materialised(first.select("node", "profile").join(named, "node").dropDuplicates(["node"]))
    pairs = materialised(pairs.join(profiles.select(F.col("node").alias("a"), F.col("profile").alias("profile_a")), "a")
                         .join(profiles.select(F.col("node").alias("b"), F.col("profile").alias("profile_b")), "b")
                         .filter(possible("profile_a", "profile_b")).select("a", "b"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = materialised(first.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(like.words), set()
        for batch in batches:
            batch = batch[~batch["node"].isin(seen)].drop_duplicates("node")
            seen.update(batch["node"])
            yield pd.DataFrame({"node": batch["node"], "set": [s.tobytes() for s in shingler.sets(batch["text"].tolist())]})

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        def test(s: bytes, t: bytes) -> bool:
            s, t = np.frombuffer(s, np.uint64), np.frombuffer(t, np.uint64)
            common = len(s) + len(t) - len(np.unique(np.concatenate([s, t])))
            return common * like.den >= like.num * (len(s) + len(t) - common)
        return pd.Series([test(s, t) for s, t in zip(x, y)], dtype=bool)

    sets = materialised(docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
                        .join(broadcast_if_small(wanted, 24), "row").select("node", "text")
                        .mapInPandas(shingle, "node long, set binary"))
    return materialised(pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
                        .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
                        .filter(similar("set_a", "set_b")).select("a", "b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable over ``edges`` (a, b), for every node that
    has an edge.  Each turn takes the smallest root among neighbours and then the root's own,
    so chains shorten by half at least."""
    both = materialised(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = materialised(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "node"))
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        nearer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = materialised(nearer.join(above, "root").select("node", "old", F.least("root", "above").alias("root")))
        roots = moved.select("node", "root")
        if moved.filter("old <> root").isEmpty():
            return roots


def join_components(docs: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, row, n_shingles and component_id (the smallest doc_id reachable by links, the
    document's own included) per document."""
    signed = materialised(signatures(docs, like, count_shingles(docs, like)))
    lists = materialised(shared_lists(signed))
    stars = lists.filter((F.col("node") != F.col("center.node")) & _possible(
        like, F.col("n"), F.col("missing"), F.col("center.n"), F.col("center.missing")))
    links = linked(stars.select(F.col("center.node").alias("a"), F.col("node").alias("b")), docs, signed, like)
    roots = components(links)

    rooted = (lists.join(roots, "node", "left")
              .select("key", "node", "n", "missing", F.coalesce("root", "node").alias("root")))
    apart = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
    open_lists = materialised(rooted.join(apart, "key"))
    a, b = (open_lists.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "missing", "root")]) for x in "ab")
    rest = (a.join(b, (a["key"] == b["key"]) & (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b"))
                   & _possible(like, F.col("n_a"), F.col("missing_a"), F.col("n_b"), F.col("missing_b")))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    more = linked(rest, docs, signed, like)
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    of_node = signed.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(roots, "node", "left")
    named = of_node.withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (signed.select("doc_id", "row", "node", F.col("n").alias("n_shingles"))
            .join(named.select("node", "root").join(names, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", "row", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def near_duplicates(docs: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, n_shingles and component_id per document."""
    return join_components(docs, like).select("doc_id", "n_shingles", "component_id")


def keep_one(docs: DataFrame, like: Likeness) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id.  Documents
    without words or without an id all stay; of rows that repeat an id within a component,
    one stays."""
    found = join_components(docs, like)
    gone = materialised(found.filter((F.col("n_shingles") > 0) & (F.col("doc_id") != F.col("component_id"))).select("row").distinct())
    again = materialised(found.filter((F.col("n_shingles") > 0) & (F.col("doc_id") == F.col("component_id")))
                         .groupBy("component_id").agg(F.min("row").alias("row"), F.count("*").alias("n")).filter("n > 1"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    kept = packed.join(gone, "row", "left_anti")
    if again.isEmpty():
        return kept.select("doc.*")
    repeated = kept.withColumn("id", F.col("doc.doc_id")).join(again.select(F.col("component_id").alias("id"), F.col("row").alias("chosen")), "id", "left")
    single = repeated.filter("chosen is null").select("doc")
    chosen = repeated.filter("chosen = row").dropDuplicates(["id"]).select("doc")
    return single.unionByName(chosen).select("doc.*")
