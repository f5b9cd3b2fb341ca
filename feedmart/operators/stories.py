"""Stories: articles joined by a common link, or by a common date and headline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.common import stored


def _links(rows: DataFrame, key: list[str]) -> DataFrame:
    """(high, low): every row tied to the lowest id with its key.  The ids of a frequent key are
    aggregated before they are shuffled, and its rows never meet in one group."""
    lowest = rows.groupBy(*key).agg(F.min("item_id").alias("low"), F.count("*").alias("n")).where(F.col("n") > 1)
    return rows.join(lowest, key).where(F.col("item_id") > F.col("low")).select(F.col("item_id").alias("high"), "low")


def lowest_reachable(links: DataFrame) -> DataFrame:
    """(high, low): for each linked id the lowest id that it reaches over ``links`` (high, low),
    itself left out where it is the lowest.

    Each pass ties the higher neighbours of every id to its lowest neighbour, then the lower ones.
    Long chains shrink to stars in a number of passes that grows with the logarithm of their length."""
    def digest(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    links = stored(links.distinct())
    before, now = None, digest(links)
    while now != before:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("lowest"))
        higher = stored(links.select(F.col("low").alias("id"), "high").join(lowest.withColumnRenamed("high", "id"), "id")
                        .select("high", F.col("lowest").alias("low")).distinct())
        lowest = higher.groupBy("high").agg(F.min("low").alias("lowest"))
        lower = higher.join(lowest, "high").where(F.col("low") > F.col("lowest")).select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = stored(lower.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct())
        before, now = now, digest(links)
    return links


def story_groups(news: DataFrame) -> DataFrame:
    """The story of every article row, copies included: its lowest id, its rows and its sources.

    Rows belong together when they have the same link, or the same date and the same headline but for
    white space around it, directly or through other rows."""
    rows = news.select("item_id", "item_url", "item_date", "source_id", F.btrim("item_title", F.lit(" \t\r\n")).alias("headline"))
    by_link = _links(rows.where(F.col("item_url") != ""), ["item_url"])
    by_headline = _links(rows.where(F.col("headline") != ""), ["item_date", "headline"])
    roots = lowest_reachable(by_link.unionByName(by_headline)).withColumnsRenamed({"high": "item_id", "low": "story_id"})
    placed = (rows.select("item_id", "source_id").join(roots, "item_id", "left")
              .withColumn("story_id", F.coalesce("story_id", "item_id")))
    sizes = (placed.groupBy("story_id", "source_id").agg(F.count("*").alias("n"))
             .groupBy("story_id").agg(F.sum("n").alias("story_rows"), F.count("source_id").alias("story_sources")))
    return placed.join(sizes, "story_id").select("item_id", "story_id", "story_rows", "story_sources")
