"""Secret scan over every version of every file, with an incremental blob ledger.

A version's text is addressed by its SHA-256.  The ledger holds one row per blob and
rule version that was ever scanned, with the spans found.  A run scans only the pairs
that the ledger lacks, however many paths share a blob, and joins the findings back to
all paths.  Everything is a DataFrame expression.

Defined results for odd input: a null text is the empty text; a null path is a path
like any other; repeated rows are repeated in the result; extra columns are ignored; spans
that start together are listed in the order of their rules; texts of any length are read whole.
"""

from __future__ import annotations

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import BROADCAST_BYTES, materialised


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least
    ``least`` characters; shorter matches are dropped after matching."""

    kind: str
    pattern: str
    group: int
    least: int


#: The order of kinds breaks ties between spans that start together.  A run of
#: characters that is too short holds no longer one, so the minimum lengths of the
#: access and hex rules stand in the pattern, which spares an array of short runs.
RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
]
BASE_KINDS = ["assign", "access", "hex"]

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, rule_version string, spans {SPANS}"
#: Bytes of a blob's name and of one span in memory, on the safe side.
BLOB_BYTES, SPAN_BYTES = 128, 64


def rule_version(rules: list[Rule]) -> str:
    return hashlib.sha256(json.dumps(rules).encode()).hexdigest()[:16]


def _spans(text: Column, found: Column, rule: Rule, rank: int) -> Column:
    """Positions of the matches ``found``, in code points.  The pieces between the
    matches give the gaps, so a running sum of lengths gives each start."""
    gaps = F.split(text, rule.pattern, -1)
    sized = F.arrays_zip(F.transform(gaps, lambda g: F.length(g)).alias("gap"),
                         F.transform(found, lambda m: F.length(m)).alias("size"),
                         F.transform(found, lambda m: F.length(
                             F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least).alias("kept"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        (start + x["size"]).alias("end"))
        return F.struct((start + F.coalesce(x["size"], F.lit(0))).alias("at"),
                        F.when(x["kept"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).cast(SPANS).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(sized, first, step)["spans"]).otherwise(F.array().cast(SPANS))


def scan_text(blobs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(blob, text) to (blob, spans), the spans ordered by start and then by kind."""
    found = blobs.select("blob", "text", *[
        F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(f"found_{i}") for i, r in enumerate(rules)])
    return found.select("blob", F.sort_array(F.concat(*[
        _spans(F.col("text"), F.col(f"found_{i}"), r, i) for i, r in enumerate(rules)])).alias("spans"))


def scan_unseen(versions: DataFrame, rules: list[Rule] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows (blob, rule_version, spans) for ``versions`` (text): one per
    distinct text whose blob was not yet scanned with these rules."""
    version = rule_version(rules)
    text = F.coalesce("text", F.lit(""))
    # Copies go before the join: each task then sends a repeated text once.
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if ledger is not None:
        blobs = blobs.join(ledger.filter(F.col("rule_version") == version).select("blob"), "blob", "left_anti")
    return scan_text(blobs, rules).select("blob", F.lit(version).alias("rule_version"), "spans")


def update_ledger(versions: DataFrame, folder: str, rules: list[Rule] = RULES) -> DataFrame:
    """The ledger kept in ``folder`` after the blobs of ``versions`` that it lacked were scanned.

    The rows of a run appear together when its write is committed.  Runs at the same time may
    both add a blob; such rows are equal, and :func:`find_secrets` reads one of them."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(folder)
    known = spark.read.schema(LEDGER).parquet(folder)
    scan_unseen(versions, rules, known).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def find_secrets(versions: DataFrame, path: str, ledger: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The findings of every path: (path column, spans), one row per version.

    Only findings in ``versions`` are joined.  They are broadcast if they are few, so that the
    paths of a much repeated text stay where they are; Spark splits such a text's paths otherwise."""
    paths = versions.select(path, F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    hits = materialised(ledger.filter((F.col("rule_version") == rule_version(rules)) & (F.size("spans") > 0))
                        .select("blob", "spans").join(paths.select("blob").distinct(), "blob", "left_semi").dropDuplicates(["blob"]))
    size = hits.agg(F.sum(F.size("spans") * SPAN_BYTES + BLOB_BYTES)).first()[0] or 0
    return (paths.join(F.broadcast(hits) if size <= BROADCAST_BYTES else hits, "blob", "left")
            .select(path, F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ledger: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id, matches per base kind, a digest of the base spans
    and all spans as text (``kind:start:end``, end exclusive).  ``ledger`` covers all texts."""
    spans = find_secrets(docs, "doc_id", ledger, rules)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return spans.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
