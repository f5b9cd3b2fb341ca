"""Remove text that an earlier document already has, to the byte.

Every byte covered by a 50-byte string that also starts in a document with a smaller
doc_id is removed.  Strings are judged on the input, overlaps count, and no match crosses
documents.

All 50-byte strings that share their smallest 20-byte hash go to the same bucket, so equal
strings meet there.  Hashes that only one document has are sorted out first, which leaves
the repetitive part of the corpus.  Strings that follow each other and share their
smallest hash travel as one snippet.  A bucket indexes its distinct snippets with a
run-length compressed Burrows-Wheeler transform.  Walking it backwards from the ends of
all snippets at once gives, for every position, the rows that match for 50 bytes or more;
samples where these row runs begin tell the earliest document among them.  A snippet that is
the only one under its hash can only equal itself, so it needs no place in the index, and
neither does one whose 50-byte strings no other snippet has.

Texts move in packs of bounded size, and the number of buckets grows with the corpus, so
that a task's memory stays the same.  A pack sends one row to each bucket; the rows grow
with the square of the corpus, so packs and buckets are as large as memory allows, and the
snippets of a bucket are indexed in several parts.  A snippet shared by many documents is
indexed once.

Defined results for odd input: a null text is empty; a null doc_id comes after all others;
rows that repeat an id do not remove text from each other; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import materialised

LENGTH, SEED = 50, 20
#: Strings per snippet at most; a snippet is then no longer than ``MOST`` + ``LENGTH`` - 1.
MOST = 63
PACK_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20
#: Bytes of snippets in one index, if they do not all share one hash.
INDEX_BYTES = 1 << 20
#: Strings hashed at a time, few enough for the processor's cache.
HASHED = 1 << 14
LAST = np.iinfo(np.int64).max
_P = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    parts = {}
    while size < length:
        parts[size] = h
        step = max(k for k in parts if k <= length - size)
        tail = parts[step]
        h = (h[:len(data) - size - step + 1] * _P) ^ tail[size:size + len(data) - size - step + 1]
        h ^= h >> np.uint64(32)
        size += step
    return h * _P


def smallest_hashes(data: np.ndarray) -> np.ndarray:
    """For each 50-byte string, the smallest hash of a 20-byte string within it."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    h = string_hashes(data, SEED)
    span, width = LENGTH - SEED + 1, 1
    while width < span:
        step = min(width, span - width)
        h = np.minimum(h[:-step], h[step:])
        width += step
    return h


class Pack:
    """Texts of some documents end to end, and their snippets."""

    def __init__(self, sizes: np.ndarray, data: bytes, n_buckets: int):
        self.data, self.ends = data, np.cumsum(sizes)
        text = np.frombuffer(data, np.uint8)
        keys = np.concatenate([smallest_hashes(text[i:i + HASHED + LENGTH - 1]) for i in range(0, max(1, len(text)), HASHED)])
        stops, new = self.ends - LENGTH + 1, np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        bounds = np.r_[self.ends - sizes, stops][np.tile(sizes >= LENGTH, 2)]
        new[bounds[bounds < len(keys)]] = True
        cuts = np.flatnonzero(new)
        doc = np.searchsorted(self.ends, cuts, "right")
        inside = np.flatnonzero(cuts < np.r_[stops, 0][doc])
        start, size = cuts[inside], np.diff(np.r_[cuts, len(keys)])[inside]
        pieces = -(-size // MOST)
        skipped = MOST * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        self.start, self.count = np.repeat(start, pieces) + skipped, np.minimum(np.repeat(size, pieces) - skipped, MOST)
        self.doc, key = np.repeat(doc[inside], pieces), keys[self.start]
        self.code = ((key % np.uint64(n_buckets)) << np.uint64(32)) | ((key // np.uint64(n_buckets)) & np.uint64(0xFFFFFFFF))

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct codes (bucket and hash), and whether several documents have them."""
        order = np.lexsort((self.doc, self.code))
        code, doc = self.code[order], self.doc[order]
        first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][:len(code)])
        last = np.r_[first[1:], len(code)][:len(first)] - 1
        return code[first], doc[first] != doc[last]

    def snippets(self, shared: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Distinct snippets with a shared hash, ordered by bucket, then the number of each
        occurrence among them and its place among ``start``."""
        place = np.flatnonzero(np.isin(self.code, shared))
        place = place[np.argsort(self.code[place] >> np.uint64(32), kind="stable")]
        start, known, data = self.start[place], {}, self.data
        number = [known.setdefault(data[a:b], len(known))
                  for a, b in zip(start.tolist(), (start + self.count[place] + LENGTH - 1).tolist())]
        return list(known), np.array(number, np.int64), place


class RunIndex:
    """Run-length Burrows-Wheeler index of snippets, for the strings that they share."""

    def __init__(self, snippets: list[bytes], docs: np.ndarray):
        self.docs, self.sizes = docs, np.array([len(s) for s in snippets])
        text = np.frombuffer(b"\0".join(snippets) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(self.sizes + 1) - 1
        text[ends] = 0
        left = np.repeat(ends, self.sizes + 1) - np.arange(len(text))
        rank, width = np.zeros(len(text), np.int64), 7
        for i in range(width):
            rank = rank * 257 + np.where(left >= i, np.r_[text[i:], np.zeros(i, np.int64)], 0)
        ranks = {}
        while True:
            order = np.argsort(rank)
            rank[order] = np.cumsum(np.r_[1, np.diff(rank[order]) != 0])
            ranks[width] = rank
            if width >= MOST + LENGTH - 1:
                break
            rank = rank * (len(text) + 1) + np.where(left >= width, np.r_[rank[width:], np.zeros(min(width, len(rank)), np.int64)][:len(rank)], 0)
            width *= 2
        order = np.argsort(rank * len(text) + np.arange(len(text)))
        before = np.r_[text[-1], text[:-1]][order]
        self.run_start = np.flatnonzero(np.r_[True, np.diff(before) != 0])
        size = np.diff(np.r_[self.run_start, len(before)])
        by_char = np.argsort(before[self.run_start], kind="stable")
        self.run_to = np.empty(len(size), np.int64)
        self.run_to[by_char] = np.cumsum(size[by_char]) - size[by_char]
        half, rest = ranks[28], np.minimum(np.arange(len(text)) + LENGTH - 28, len(text) - 1)
        a, b = half[order], half[rest][order]
        self.match_start = np.flatnonzero(np.r_[True, (np.diff(a) != 0) | (np.diff(b) != 0)])
        self.earliest = np.minimum.reduceat(np.repeat(docs, self.sizes + 1)[order], self.match_start)

    def earlier(self) -> np.ndarray:
        """Per snippet a bit for each of its 50-byte strings: set if a document before the
        snippet's own has it too."""
        row, out = np.arange(len(self.sizes)), np.zeros(len(self.sizes), np.int64)
        alive = np.arange(len(self.sizes))
        for length in range(1, self.sizes.max(initial=0) + 1):
            keep = self.sizes[alive] >= length
            alive, row = alive[keep], row[keep]
            run = np.searchsorted(self.run_start, row, "right") - 1
            row = self.run_to[run] + row - self.run_start[run]
            if length >= LENGTH:
                first = self.earliest[np.searchsorted(self.match_start, row, "right") - 1]
                out[alive] |= (first < self.docs[alive]).astype(np.int64) << (self.sizes[alive] - length)
        return out


def with_company(snippets: list[bytes]) -> np.ndarray:
    """Whether a snippet has a 50-byte string that occurs once more among ``snippets``."""
    count = np.fromiter(map(len, snippets), np.int64, len(snippets)) - LENGTH + 1
    first = np.cumsum(count) - count
    inside = np.arange(count.sum()) + np.repeat(np.arange(len(count)) * (LENGTH - 1), count)
    found = string_hashes(np.frombuffer(b"".join(snippets), np.uint8), LENGTH)[inside]
    order = np.argsort(found)
    same = np.diff(found[order]) == 0
    again = np.zeros(len(found), bool)
    again[order] = np.r_[False, same] | np.r_[same, False]
    return np.logical_or.reduceat(again, first)


def earlier_strings(snippets: list[bytes], docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``RunIndex.earlier`` for snippets of which only those with equal hashes can share strings."""
    out = np.zeros(len(snippets), np.int64)
    order = np.argsort(hashes, kind="stable")
    group = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0][:len(order)])
    size = np.diff(np.r_[group, len(order)])
    order = order[np.repeat(size > 1, size)]
    for part in _parts(order, hashes, snippets):
        part = part[with_company([snippets[i] for i in part])]
        if len(part):
            out[part] = RunIndex([snippets[i] for i in part], docs[part]).earlier()
    return out


def _parts(order: np.ndarray, hashes: np.ndarray, snippets: list[bytes]) -> Iterator[np.ndarray]:
    """``order`` cut between different hashes after every ``INDEX_BYTES`` of snippets."""
    if len(order):
        ends = np.cumsum([len(snippets[i]) for i in order])
        group = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
        lot = np.r_[0, ends][group] // INDEX_BYTES
        yield from np.split(order, group[1:][np.diff(lot) != 0])


def _packs(docs: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size, squeeze = [], [], 0, zstandard.ZstdCompressor(3)

        def row() -> pd.DataFrame:
            data = b"".join(texts)
            name = int.from_bytes(hashlib.sha256(repr(ids).encode() + data).digest()[:8], "little", signed=True)
            return pd.DataFrame({"pack": [name], "ids": [np.array(ids, np.int64)],
                                 "sizes": [np.array([len(t) for t in texts], np.int64)], "data": [squeeze.compress(data)]})

        for batch in batches:
            for i, t in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids.append(i)
                texts.append(t.encode())
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    yield row()
                    ids, texts, size = [], [], 0
        if ids:
            yield row()

    return docs.select(F.coalesce("doc_id", F.lit(int(LAST))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(pack, "pack long, ids array<long>, sizes array<long>, data binary")


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 per document, and with
    ``with_text`` the remaining bytes as ``kept``."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(128, total // BUCKET_BYTES)
    packs = materialised(_packs(docs)).withColumn("copy", F.monotonically_increasing_id())

    def load(row) -> Pack:
        return Pack(np.asarray(row.sizes), zstandard.ZstdDecompressor().decompress(row.data), n_buckets)

    def send_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                code, several = load(row).hashes()
                bucket = (code >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.r_[True, np.diff(bucket) != 0][:len(bucket)])
                low = code.astype(np.uint32)
                yield pd.DataFrame([(row.copy, int(bucket[a]), low[a:b].tobytes(), several[a:b].tobytes())
                                    for a, b in zip(cuts, np.r_[cuts[1:], len(code)])], columns=["copy", "bucket", "hashes", "several"])

    def find_shared(group: pd.DataFrame) -> pd.DataFrame:
        every = np.frombuffer(b"".join(group["hashes"]), np.uint32)
        several = np.frombuffer(b"".join(group["several"]), bool)
        order = np.argsort(every)
        first = np.r_[True, np.diff(every[order]) != 0]
        kind = np.cumsum(first) - 1
        often = (np.bincount(kind) > 1) | (np.bincount(kind, several[order]) > 0)
        shared = np.empty(len(every), bool)
        shared[order] = often[kind]
        ends = np.cumsum(group["several"].map(len)).tolist()
        found = [every[a:b][shared[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
        return pd.DataFrame({"copy": group["copy"], "bucket": group["bucket"], "hashes": found})[[len(f) > 0 for f in found]]

    shared = materialised(
        packs.select("copy", "sizes", "data").mapInPandas(send_hashes, "copy long, bucket long, hashes binary, several binary")
        .groupBy("bucket").applyInPandas(find_shared, "copy long, bucket long, hashes binary"))
    asked = packs.join(shared.groupBy("copy").agg(F.collect_list(F.struct("bucket", "hashes")).alias("shared")), "copy", "left")

    def codes(shared) -> np.ndarray:
        parts = [(np.uint64(s["bucket"]) << np.uint64(32)) | np.frombuffer(s["hashes"], np.uint32).astype(np.uint64)
                 for s in (shared if shared is not None else [])]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    def send_snippets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pack, ids = load(row), np.asarray(row.ids)
                known, number, place = pack.snippets(codes(row.shared))
                first, code = np.full(len(known), LAST), np.zeros(len(known), np.uint64)
                np.minimum.at(first, number, ids[pack.doc[place]])
                code[number] = pack.code[place]
                bucket, hashes, sizes = (code >> np.uint64(32)).astype(np.int64), code.astype(np.uint32), np.fromiter(map(len, known), np.uint8, len(known))
                cuts = np.flatnonzero(np.r_[True, np.diff(bucket) != 0][:len(bucket)]).tolist()
                yield pd.DataFrame([(row.copy, int(bucket[a]), b"".join(known[a:b]), sizes[a:b].tobytes(), first[a:b].tobytes(), hashes[a:b].tobytes())
                                    for a, b in zip(cuts, [*cuts[1:], len(known)])], columns=["copy", "bucket", "text", "sizes", "first", "hashes"])

    def index(group: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        numbers = []
        for text, sizes in zip(group["text"], group["sizes"]):
            ends = np.cumsum(np.frombuffer(sizes, np.uint8).astype(np.int64)).tolist()
            numbers += [known.setdefault(text[a:b], len(known)) for a, b in zip([0, *ends], ends)]
        number, docs, hashes = np.array(numbers), np.full(len(known), LAST), np.zeros(len(known), np.uint32)
        np.minimum.at(docs, number, np.frombuffer(b"".join(group["first"]), np.int64))
        hashes[number] = np.frombuffer(b"".join(group["hashes"]), np.uint32)
        first, earlier = docs[number], earlier_strings(list(known), docs, hashes)[number]
        ends = np.cumsum(group["sizes"].map(len)).tolist()
        return pd.DataFrame({"copy": group["copy"], "bucket": group["bucket"], "first": [first[a:b].tobytes() for a, b in zip([0, *ends], ends)],
                             "earlier": [earlier[a:b].tobytes() for a, b in zip([0, *ends], ends)]})

    answers = (asked.filter("shared is not null").mapInPandas(send_snippets, "copy long, bucket long, text binary, sizes binary, first binary, hashes binary")
               .groupBy("bucket").applyInPandas(index, "copy long, bucket long, first binary, earlier binary")
               .groupBy("copy").agg(F.collect_list(F.struct("bucket", "first", "earlier")).alias("answers")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pack, ids = load(row), np.asarray(row.ids)
                change = np.zeros(len(pack.data) + 1, np.int32)
                answers = sorted(row.answers if row.answers is not None else [], key=lambda a: a["bucket"])
                first, bits = np.full(len(pack.start), LAST), np.zeros(len(pack.start), np.int64)
                _, number, place = pack.snippets(codes(row.shared))
                first[place] = np.frombuffer(b"".join(a["first"] for a in answers), np.int64)[number]
                bits[place] = np.frombuffer(b"".join(a["earlier"] for a in answers), np.int64)[number]
                whole = ids[pack.doc] > first
                change[pack.start[whole]] += 1
                change[(pack.start + pack.count)[whole] + LENGTH - 1] -= 1
                part = ~whole & (bits != 0)
                bits, start, count = bits[part], pack.start[part], pack.count[part]
                for i in range(MOST):
                    at = start[(i < count) & ((bits >> i) & 1 == 1)] + i
                    change[at] += 1
                    change[at + LENGTH] -= 1
                gone, out = np.cumsum(change[:-1]) > 0, []
                data, start = np.frombuffer(pack.data, np.uint8), 0
                for i, end in zip(ids.tolist(), pack.ends.tolist()):
                    mine = gone[start:end]
                    kept = data[start:end][~mine].tobytes()
                    out.append((None if i == LAST else i, end - start, int(mine.sum()), int((np.diff(mine.astype(np.int8), prepend=0) == 1).sum()),
                                hashlib.sha256(kept).hexdigest(), kept if with_text else None))
                    start = end
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})

    result = asked.join(answers, "copy", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if with_text else result.drop("kept")
