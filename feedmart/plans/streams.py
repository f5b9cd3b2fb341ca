"""Streaming jobs over a store folder.  Each starts a fresh output folder, runs
its stream over everything that has landed (``availableNow``) and returns the
maintained result.  Run again on the same output folder, a stream resumes from
its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.ingest import ingest_in_order
from feedmart.plans.reports import report_time
from feedmart.session import new_run_dir
from feedmart.sources.store import Store
from feedmart.streaming import jobs


def stream_daily_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return jobs.stream_daily_counts(spark, folder, folder, out or new_run_dir(spark, "stream_daily_counts"))


def stream_rolling_24h_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The hourly rolling counts from the first hour of the history to the report time."""
    from feedmart.plans.reports import DEFAULT_FIRST_HOUR
    return jobs.stream_rolling_24h_counts(spark, folder, folder, DEFAULT_FIRST_HOUR, report_time(spark),
                                          out or new_run_dir(spark, "stream_rolling_24h_counts"))


def stream_source_marks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return jobs.stream_source_marks(spark, folder, out or new_run_dir(spark, "stream_source_marks"))


def stream_feed_health(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return jobs.stream_feed_health(spark, folder, folder, out or new_run_dir(spark, "stream_feed_health"))


def stream_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return jobs.stream_dedup(spark, folder, out or new_run_dir(spark, "stream_dedup"))


def stream_category_summary(spark: SparkSession, folder: str, as_of=None, out: str | None = None) -> DataFrame:
    return jobs.stream_category_summary(spark, folder, folder, report_time(spark, as_of),
                                        out or new_run_dir(spark, "stream_category_summary"))


def ingest_stream(spark: SparkSession, folder: str, landing: str | None = None,
                  out: str | None = None) -> DataFrame:
    """Keep loading landed fetches (``feed_bodies`` of ``landing``, default the
    folder itself) into a store started from the folder's tables.

    The order of arrival makes no difference: a poll that arrives late, or in several
    files, takes its place among those loaded before.  Fetches already applied are
    passed over, so a repeated or replayed micro-batch adds nothing, whatever else was
    loaded into the store.  Returns every appended article row.
    """
    out = out or new_run_dir(spark, "ingest_stream")
    store = Store(spark, folder, out)
    jobs.run_available(jobs.table_stream(spark, landing or folder, "feed_bodies"),
                       f"{out}/_checkpoints/ingest", lambda batch, _: ingest_in_order(store, batch))
    return store.appended_news()


def start_ingest_stream(spark: SparkSession, folder: str, out: str, landing: str | None = None,
                        interval: str = "5 minutes"):
    """The continuous form of :func:`ingest_stream`: a query that loads whatever
    landed every ``interval`` until stopped, resuming from its checkpoint in
    ``out``.  Returns the running ``StreamingQuery``; the maintained rows are
    ``Store(spark, folder, out).appended_news()``."""
    store = Store(spark, folder, out)
    return (jobs.table_stream(spark, landing or folder, "feed_bodies").writeStream
            .foreachBatch(lambda batch, _: ingest_in_order(store, batch))
            .option("checkpointLocation", f"{out}/_checkpoints/ingest")
            .trigger(processingTime=interval).start())
