"""Fixity audit of web archives: find damaged records by comparing hash trees.

A replica is a table of archive records: archive, record offset and record bytes.  Records
are hashed, the hashes of each range of offsets are hashed together in order, and so on by
ranges of ranges up to one root per replica.  Two replicas with equal roots are equal.
Otherwise the comparison descends, level by level, only into ranges whose hashes differ,
and ends at the damaged records.

Defined results for odd input: a null payload hashes like an empty one; a null archive is an
archive of its own; records that repeat an offset are hashed together in order of
their hashes; an empty replica differs from a filled one in every record; extra columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import materialised

#: Bytes of an archive under one leaf range, as a power of two, and bits per level above.
LEAF_BITS, LEVEL_BITS = 16, 4
#: Levels of offset ranges: the last one spans 4 GiB, more than an archive file holds.
LEVELS = 5


def archive_records(pages: DataFrame) -> DataFrame:
    """WARC response records of ``pages`` (page_id, url, html): archive, offset, page_id and
    record.  Each task writes its pages as one archive, one record after the other."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offset = 0
        for batch in batches:
            records, offsets = [], []
            for page, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                body = (html or "").encode()
                name = "" if pd.isna(page) else int(page)
                head = (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{name}>\r\n"
                        f"WARC-Target-URI: {url or ''}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
                records.append(head.encode() + body + b"\r\n\r\n")
                offsets.append(offset)
                offset += len(records[-1])
            yield pd.DataFrame({"archive": batch["archive"], "offset": offsets, "page_id": batch["page_id"].astype("Int64"), "record": records})

    return (pages.select(F.spark_partition_id().cast("long").alias("archive"), "page_id", "url", "html")
            .mapInPandas(write, "archive long, offset long, page_id long, record binary"))


def record_hashes(replica: DataFrame) -> DataFrame:
    return replica.select(F.coalesce("archive", F.lit(-1)).alias("archive"), F.coalesce("offset", F.lit(-1)).alias("offset"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"), F.octet_length("record").alias("size"))


def tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels of a replica's tree from its leaf ranges to the root: (archive, node, hash).
    A node joins the hashes of at most 16 ranges, or of the records that start within one leaf
    range.  Archives are joined in the same way, by ranges of their numbers."""
    def joined(rows: DataFrame, order: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(order, "hash")))
        return rows.groupBy("archive", "node").agg(
            F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p[order], p["hash"])), ","), 256).alias("hash"))

    levels = [materialised(joined(hashes.withColumn("node", F.shiftright("offset", LEAF_BITS)), "offset"))]
    for _ in range(1, LEVELS):
        below = levels[-1].withColumnRenamed("node", "part").withColumn("node", F.shiftright("part", LEVEL_BITS))
        levels.append(joined(below, "part"))
    levels[-1] = materialised(levels[-1])
    return levels


def _differing(a: DataFrame, b: DataFrame, key: list[str], within: DataFrame | None) -> DataFrame:
    """Keys whose hashes differ or that one side lacks, looking only into the ranges ``within``."""
    if within is not None:
        a, b = (x.join(within, ["archive", "parent"], "left_semi") for x in (a, b))
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key]
    both = a.alias("a").join(b.alias("b"), same, "full")
    return both.filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def replica_roots(levels: list[DataFrame]) -> tuple[str, int]:
    """Root hash of a replica and its number of archives, the hashes of archives being summed
    by ranges of a thousand first."""
    top = levels[-1].groupBy("archive").agg(F.sha2(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda p: F.concat_ws(":", p["node"], p["hash"])), ","), 256).alias("hash"))
    while True:
        n = top.count()
        if n <= 1000:
            rows = sorted(top.collect())
            return hashlib.sha256(repr([tuple(r) for r in rows]).encode()).hexdigest(), n
        top = materialised(top.groupBy(F.floor(F.col("archive") / 1000).alias("range")).agg(F.sha2(F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("archive", "hash"))), lambda p: F.concat_ws(":", p["archive"], p["hash"])), ","), 256).alias("hash"))
            .withColumnRenamed("range", "archive"))


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas: archive, offset, the hash and size of the
    record in each (null where a replica has none at this offset)."""
    hashes = [materialised(record_hashes(r)) for r in (first, second)]
    trees = [tree(h) for h in hashes]
    records = [h.withColumn("parent", F.shiftright("offset", LEAF_BITS)) for h in hashes]
    if replica_roots(trees[0]) == replica_roots(trees[1]):
        within = hashes[0].limit(0).select("archive", F.col("offset").alias("parent"))
    else:
        within = None
        for a, b in zip(reversed(trees[0]), reversed(trees[1])):
            a, b = (x.withColumn("parent", F.shiftright("node", LEVEL_BITS)) for x in (a, b))
            found = _differing(a, b, ["archive", "node"], within)
            within = materialised(found.select(F.coalesce("a.archive", "b.archive").alias("archive"),
                                               F.coalesce("a.node", "b.node").alias("parent")))
    return _differing(*records, ["archive", "offset"], within).select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.offset", "b.offset").alias("offset"),
        F.col("a.hash").alias("first_hash"), F.col("b.hash").alias("second_hash"),
        F.col("a.size").alias("first_size"), F.col("b.size").alias("second_size"))


#: Columns of a stored capture, in the order in which differences are named.
CAPTURE = ["url", "captured_at", "body", "digest"]
#: Record numbers per archive, as a power of two, and places between two of them: 64 share a leaf range.
RECORD_BITS, SPACING_BITS = 22, 10


def _captures(replica: DataFrame) -> DataFrame:
    """One row per record: the digest of every column, null where the column is, and whether the body
    matches its stored digest.  Of rows that repeat a record number the least counts."""
    digests = [F.sha2(F.col(c).cast("string"), 256).alias(c) for c in CAPTURE]
    intact = F.coalesce(F.sha2("body", 256) == F.col("digest"), F.lit(False)).alias("intact")
    return materialised(replica.select("record_id", F.struct(*digests, intact).alias("capture"))
                        .groupBy("record_id").agg(F.min("capture").alias("capture")))


def differing_captures(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records on which two replicas of captures (record_id, url, captured_at, body, digest) differ.

    Returns record_id, status (only_a, only_b or changed), the names of the differing columns, and
    for each replica whether its body still matches its digest.  Bodies are read once, to be hashed;
    the trees lead to the differing records, and only these are compared column by column."""
    replicas = [_captures(r) for r in (first, second)]
    in_archive = (1 << RECORD_BITS) - 1

    def records(captures: DataFrame) -> DataFrame:
        columns = [F.coalesce(F.col(f"capture.{c}"), F.lit("-")) for c in CAPTURE]
        return captures.select(F.shiftright("record_id", RECORD_BITS).alias("archive"),
                               F.shiftleft(F.col("record_id").bitwiseAND(in_archive), SPACING_BITS).alias("offset"),
                               F.concat_ws(",", *columns).cast("binary").alias("record"))
    damaged = damaged_records(*map(records, replicas))
    found = materialised(damaged.select(F.shiftleft("archive", RECORD_BITS).bitwiseOR(F.shiftright("offset", SPACING_BITS)).alias("record_id")))
    a, b = (r.withColumnRenamed("capture", name) for r, name in zip(replicas, "ab"))
    changed = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), c) for c in CAPTURE]), lambda c: c.isNotNull())
    status = F.when(F.col("b").isNull(), "only_a").when(F.col("a").isNull(), "only_b").otherwise("changed")
    return (found.join(a, "record_id", "left").join(b, "record_id", "left").withColumn("status", status)
            .select("record_id", "status", F.when(F.col("status") == "changed", changed).alias("fields"),
                    F.col("a.intact").alias("a_intact"), F.col("b.intact").alias("b_intact")))
