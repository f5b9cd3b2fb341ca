"""The configured source list: versions of a whitespace-separated URL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import ntz
from feedmart.functions.text import source_name, split_urls


def parse_source_list(config: DataFrame) -> DataFrame:
    """One row per URL of each version, with its position and derived name."""
    return (config.select("config_id", F.posexplode(split_urls(F.col("text"))).alias("pos", "source_url"))
            .select("config_id", F.col("pos").cast("int").alias("pos"), "source_url",
                    source_name(F.col("source_url")).alias("source_name")))


def source_list_changes(config: DataFrame) -> DataFrame:
    """URLs each version adds or removes compared with the version before it
    (versions ordered by set_at, then config_id).  The window runs over the
    version table, one row per version."""
    order = Window.orderBy("set_at", "config_id")
    sets = config.select("config_id", "set_at",
                         F.array_distinct(split_urls(F.col("text"))).alias("urls"))
    paired = sets.withColumn("prev", F.lag("urls").over(order)).where(F.col("prev").isNotNull())
    added = paired.select("config_id", F.explode(F.array_except("urls", "prev")).alias("source_url"),
                          F.lit("added").alias("change"))
    removed = paired.select("config_id", F.explode(F.array_except("prev", "urls")).alias("source_url"),
                            F.lit("removed").alias("change"))
    return added.unionByName(removed)


def list_in_force(config: DataFrame, at) -> DataFrame:
    """URLs of the version in force at ``at`` (latest set_at not after it, higher
    config_id on a tie), each once, at its first position."""
    chosen = (config.where(F.col("set_at") <= ntz(at))
              .agg(F.max(F.struct("set_at", "config_id")).alias("v"))
              .select(F.col("v.config_id").alias("config_id")))
    urls = parse_source_list(config.join(chosen, "config_id", "left_semi"))
    return urls.groupBy("source_url").agg(F.min("pos").alias("pos"),
                                          F.first("source_name").alias("source_name"))
