"""Feed jobs: the configured source list, landed documents and parsed entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import dates
from feedmart.sources import config as cfg
from feedmart.sources import feeds as fd
from feedmart.session import new_run_dir
from feedmart.sources.fetching import FeedSource
from feedmart.sources.tables import Tables, read_table, table_path, write_new

#: Time at which the configured list is taken for registration.
DEFAULT_LIST_TIME = "2024-02-01 00:00:00"


def parse_source_list(spark: SparkSession, folder: str) -> DataFrame:
    return cfg.parse_source_list(Tables(spark, folder).source_config)


def source_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cfg.source_list_changes(Tables(spark, folder).source_config)


def register_configured_sources(spark: SparkSession, folder: str, at=DEFAULT_LIST_TIME,
                                out: str | None = None) -> DataFrame:
    """Register every URL of the list in force at ``at`` that the sources table
    lacks, write the grown table and return it.  Running it on its own output adds
    nothing."""
    from feedmart.operators.common import sequence_ids
    t = Tables(spark, folder)
    sources = t.sources
    urls = cfg.list_in_force(t.source_config, at)
    known = sources.select("source_url").where(F.col("source_url").isNotNull()).distinct()
    unseen = urls.join(known, "source_url", "left_anti")
    top = sources.agg(F.coalesce(F.max("source_id"), F.lit(0)).alias("m")).first()["m"]
    added = sequence_ids(unseen, ["pos"], top + 1, "source_id")
    grown = sources.unionByName(added.select("source_id", "source_url", "source_name"))
    out = out or new_run_dir(spark, "register_configured_sources")
    write_new(grown, table_path(out, "sources"))
    return read_table(spark, out, "sources")


def parse_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return fd.parse_feeds(Tables(spark, folder).feed_bodies)


def broken_feeds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine the fetches that yield no feed: written apart, then returned."""
    out = out or new_run_dir(spark, "broken_feeds")
    write_new(fd.broken_feeds(Tables(spark, folder).feed_bodies), table_path(out, "broken_feeds"))
    return spark.read.parquet(table_path(out, "broken_feeds"))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fd.feed_health(t.feed_bodies, t.sources)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of failed or broken fetches per URL, over both landings of the folder."""
    t = Tables(spark, folder)
    return fd.feed_outages(fd.combine_feeds(t.feed_bodies, t.late_bodies))


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Where a feed was renewed entirely between two polls, over both landings of the folder."""
    t = Tables(spark, folder)
    return fd.feed_gaps(fd.combine_feeds(t.feed_bodies, t.late_bodies))


def project_items(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents straight to article-shaped rows with a UTC date."""
    entries = fd.parse_feeds(Tables(spark, folder).feed_bodies)
    return (dates.with_item_date(entries, "published", "item_date")
            .select("poll_id", "source_url", "pos", "item_date",
                    F.col("title").alias("item_title"), F.col("link").alias("item_url"),
                    F.col("description").alias("item_description"))
            .where(F.col("item_date").isNotNull()))


def fetch_feeds(spark: SparkSession, folder: str, at=None, out: str | None = None,
                source: type[FeedSource] = FeedSource) -> DataFrame:
    """Download every URL of the source list in force (now, or at the time ``at``), many at once, and
    land one row per URL, failures included.  The poll is the five-minute slot of the run."""
    now = dt.datetime.now(dt.timezone.utc)
    urls = cfg.list_in_force(Tables(spark, folder).source_config, at or now.strftime("%Y-%m-%d %H:%M:%S"))
    spark.dataSource.register(source)
    # The list is a text that a user keeps by hand, so it fits into an option.
    fetched = (spark.read.format("feeds").option("urls", " ".join(r.source_url for r in urls.orderBy("pos").collect()))
               .option("poll_id", int(now.timestamp()) // 300).load())
    out = out or new_run_dir(spark, "fetch_feeds")
    write_new(fetched, table_path(out, "feed_bodies"))
    return read_table(spark, out, "feed_bodies")


def source_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness per feed URL: minutes from publication to first delivery."""
    from feedmart.operators.estimates import source_lag as lag
    fetches = fd.distinct_fetches(Tables(spark, folder).feed_bodies)
    return lag(fd.entries_of(fd.parse_documents(fetches)), fetches)
