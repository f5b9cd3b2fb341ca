"""Repeated articles: the same exact non-NULL URL and the same date.

The lowest ``item_id`` of a group survives, across sources; NULL URLs never
compare equal, so those rows always survive.  The plans only ever shuffle the
narrow key columns (URL, date, id, source): the groups are found by a
partially-aggregated ``groupBy``, and the wide article rows are filtered with an
anti-join against the removed ids, broadcast when their count allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import ntz
from feedmart.operators.common import small_side, stored

KEY = ["item_url", "item_date"]


def copy_groups(news: DataFrame) -> DataFrame:
    """Groups with more than one row: key, kept row's id and source, and size.
    Partial aggregation before the shuffle keeps a hot key cheap."""
    return (news.where(F.col("item_url").isNotNull())
            .groupBy(*KEY)
            .agg(F.min(F.struct("item_id", "source_id")).alias("kept"), F.count("*").alias("group_size"))
            .where(F.col("group_size") > 1))


def duplicate_copies(news: DataFrame) -> DataFrame:
    """Every row that deduplication removes, with the row it repeats."""
    groups = copy_groups(news)
    rows = news.select("item_id", "source_id", *KEY).where(F.col("item_url").isNotNull())
    return (rows.join(groups, KEY)
            .where(F.col("item_id") > F.col("kept.item_id"))
            .select("item_id",
                    F.col("kept.item_id").alias("kept_item_id"),
                    "source_id",
                    F.col("kept.source_id").alias("kept_source_id"),
                    (F.col("source_id") == F.col("kept.source_id")).alias("same_source")))


def deduplicate_news(news: DataFrame) -> DataFrame:
    """``news`` without its copies, all columns unchanged.  Idempotent."""
    removed = duplicate_copies(news).select("item_id")
    return news.join(small_side(removed), "item_id", "left_anti")


def duplicate_rank(news: DataFrame) -> DataFrame:
    """Position of each row's id among the rows sharing its URL and date (1 = kept),
    and the group's size; both NULL for a NULL URL.

    Group sizes come from a partially aggregated count, so a singleton needs no
    sort.  Rows of repeated groups are range-partitioned by (URL, date, id), which
    splits even one hot group over many tasks; each range numbers its rows
    locally and a small table of per-(range, group) counts, summed in range
    order, gives every range its offset within the group.  The ranged rows are stored
    once, so both uses see the same ranges.
    """
    keyed = news.select("item_id", *KEY).where(F.col("item_url").isNotNull())
    sizes = keyed.groupBy(*KEY).agg(F.count("*").alias("group_size"))
    sized = keyed.join(sizes, KEY)
    singles = sized.where(F.col("group_size") == 1).select(
        "item_id", F.lit(1).cast("long").alias("dup_rank"), "group_size")
    ranged = stored(sized.where(F.col("group_size") > 1)
                    .repartitionByRange(*KEY, "item_id")
                    .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *KEY).orderBy("item_id")))
    per_part = ranged.groupBy("_part", *KEY).agg(F.count("*").alias("_n"))
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*KEY).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    repeats = (local.join(offsets.select("_part", *KEY, "_offset"), ["_part", *KEY])
               .select("item_id", (F.col("_offset") + F.col("_local")).cast("long").alias("dup_rank"),
                       "group_size"))
    unkeyed = news.where(F.col("item_url").isNull()).select(
        "item_id", F.lit(None).cast("long").alias("dup_rank"), F.lit(None).cast("long").alias("group_size"))
    return singles.unionByName(repeats).unionByName(unkeyed)


def source_overlap(news: DataFrame) -> DataFrame:
    """Per (kept row's source, copy's source): how many copies repeat that source's rows."""
    return (duplicate_copies(news).groupBy("kept_source_id", "source_id")
            .agg(F.count("*").alias("copies")))


def drop_repeats(candidates: DataFrame, order: list[str], stored: DataFrame) -> DataFrame:
    """Keep the candidates (``link``, ``item_date`` plus ``order`` columns) that repeat
    neither a stored article nor an earlier candidate by link and date.

    Stored keys are looked up with the candidates' keys as the broadcast side after a
    size check, so the stored table is scanned (its date range pruned by Parquet
    statistics) but never shuffled.  A NULL link always stays.
    """
    linked = candidates.where(F.col("link").isNotNull())
    keys = linked.select(F.col("link").alias("item_url"), "item_date").distinct()
    bounds = linked.agg(F.min("item_date"), F.max("item_date")).first()
    if bounds[0] is None:
        return candidates
    hits = (stored.select(*KEY).where(F.col("item_date").between(ntz(bounds[0]), ntz(bounds[1])))
            .join(small_side(keys), KEY, "left_semi")
            .select(F.col("item_url").alias("link"), "item_date").distinct())
    return keep_first(candidates, order, hits)


def keep_first(candidates: DataFrame, order: list[str], taken: DataFrame) -> DataFrame:
    """Keep the first candidate in ``order`` of each link and date that is not among the distinct
    rows of ``taken`` (``link``, ``item_date``), and all without a link."""
    linked = candidates.where(F.col("link").isNotNull())
    fresh = linked.join(taken, ["link", "item_date"], "left_anti")
    kept = fresh.join(first_of_each(fresh, order), ["link", "item_date", *order], "left_semi")
    return kept.unionByName(candidates.where(F.col("link").isNull()))


def first_of_each(candidates: DataFrame, order: list[str]) -> DataFrame:
    """``link``, ``item_date`` and ``order`` of the first candidate in ``order`` of each link and date,
    and of all without a link."""
    first = (candidates.where(F.col("link").isNotNull()).groupBy("link", "item_date")
             .agg(F.min(F.struct(*order)).alias("_first"))
             .select("link", "item_date", *[F.col(f"_first.{c}").alias(c) for c in order]))
    return first.unionByName(candidates.where(F.col("link").isNull()).select(*first.columns))
