"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size, so it is the same for all
documents of a source.  The expected copies are summed along the source, from its
longest document to its shortest, one random offset is added, and a document is
emitted once for each whole number that the running sum crosses.  The order by
length keeps the words taken close to the target: neighbours are of equal length,
so one can stand for the other.

Defined results for odd input: a null text has size 0; documents without a source
form one source of their own, last in order; rows that repeat a doc_id, source and
size share one draw, so each of them gets the same number of copies; an empty table
gives an empty mix.  Other columns are carried along and never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import materialised, word_count

UNIT = ["doc_id", "source", "size"]


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most: float) -> DataFrame:
    """Target words per source: ``share`` of all words dealt out by weight, at most
    ``most`` times a source's own words, the excess going to the others by weight.

    ``sizes`` has (source, source_size).  The weights go to the sources in code-point
    order, null last, and repeat.  A source is at its cap exactly when the common
    rate (words per unit of weight) exceeds cap / weight, so the rate is found along
    the sources ordered by that ratio.  Both windows hold one row per source."""
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (n % len(weights) + 1).cast("int"))
    along = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    dealt = (sizes.withColumn("weight", weight)
             .withColumn("cap", most * F.col("source_size"))
             .withColumn("ratio", F.col("cap") / F.col("weight"))
             .withColumn("total", share * F.sum("source_size").over(Window.partitionBy()))
             .withColumn("capped", F.sum("cap").over(along.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("open", F.sum("weight").over(along.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("rate", (F.col("total") - F.coalesce("capped", F.lit(0.0))) / F.col("open")))
    rate = F.min(F.when(F.col("rate") <= F.col("ratio"), F.struct("ratio", "rate"))).over(Window.partitionBy())
    return (dealt.withColumn("common", rate["rate"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")))


def draw_copies(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document: one row per (doc_id, source, size) with
    ``n_rows`` (rows of the table that share the key), ``source_size``, ``target`` and
    ``copies``.

    Texts are read once and only three narrow columns move.  The running sum is
    distributed: rows are laid out by source and length over all tasks, numbered
    where they lie, and each piece of a source starts where the pieces before it end,
    so a source of any size is spread evenly."""
    units = materialised(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy(*UNIT).agg(F.count("*").alias("n_rows")))
    targets = materialised(source_targets(
        units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size")),
        weights, share, most))
    order = [F.col("source"), F.col("size").desc(), F.col("doc_id")]
    laid = materialised(
        units.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("seat", F.monotonically_increasing_id()))
    piece = F.shiftright("seat", 33)
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (laid.groupBy("source", piece.alias("piece"))
              .agg(F.min("seat").alias("first"), F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
              .join(targets.withColumnRenamed("source", "target_source"),
                    F.col("source").eqNullSafe(F.col("target_source")))
              .select(F.col("source").alias("piece_source"), F.col("piece").alias("at_piece"), "start",
                      "source_size", "target"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    rank = F.col("seat") + F.col("start")
    crossed = F.floor((rank + 1) * each + offset) - F.floor(rank * each + offset)
    return (laid.withColumn("piece", piece)
            .join(pieces, F.col("source").eqNullSafe(F.col("piece_source")) & (F.col("piece") == F.col("at_piece")))
            .select(*UNIT, "n_rows", "source_size", "target",
                    F.least(crossed, F.ceil(each)).cast("long").alias("copies")))


def mix_report(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
               seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target of its source, and
    taken, the words that the mix takes from it, repeats counted."""
    return (draw_copies(docs, weights, share, most, seed)
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
            .select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as drawn, all its columns unchanged."""
    drawn = (draw_copies(docs, weights, share, most, seed).filter("copies > 0")
             .select(*[F.col(c).alias(f"drawn_{c}") for c in [*UNIT, "copies"]]))
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("of_doc"),
                         F.col("source").alias("of_source"), word_count(F.col("text")).alias("of_size"))
    return (packed.join(drawn, F.col("of_doc").eqNullSafe(F.col("drawn_doc_id"))
                        & F.col("of_source").eqNullSafe(F.col("drawn_source"))
                        & (F.col("of_size") == F.col("drawn_size")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("drawn_copies"))))
            .select("row.*"))
