"""Continuous loads and reports over file streams of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.operators import dedup, labels as lb
from feedmart.operators import mart, report
from feedmart.session import checkpoint_dir
from feedmart.sources import feeds as fd
from feedmart.sources.store import Store
from feedmart.sources.tables import read_latest_version, table_path, write_version


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder`` as they land: both a
    ``<name>.parquet`` file and files inside a ``<name>.parquet`` folder."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    base = table_path(folder, name)
    if _is_dir(spark, base):
        return reader.parquet(base)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def run_available(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "append") -> None:
    """Process everything that has landed, then stop; the checkpoint carries state
    and progress to the next run."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest(spark: SparkSession, path: str) -> DataFrame:
    return read_latest_version(spark, path)


def stream_daily_counts(spark: SparkSession, news_folder: str, dims_folder: str, out: str) -> DataFrame:
    """Articles per label and day, maintained as news rows stream in.  The state
    is one count per (label, day); every batch writes the full (small) result as
    a new version."""
    from feedmart.sources.tables import Tables
    t = Tables(spark, dims_folder)
    labelled = lb.attach_labels(table_stream(spark, news_folder, "news"), t.categories, t.category_groups)
    counts = (labelled.groupBy(F.col("label").alias("categ_name"), F.to_date("item_date").alias("day"))
              .agg(F.count("*").alias("count")))
    path = table_path(out, "daily_counts")
    run_available(counts, f"{out}/_checkpoints/daily_counts",
                  lambda df, _: write_version(spark, df, path), "complete")
    return latest(spark, path)


def stream_rolling_24h_counts(spark: SparkSession, news_folder: str, dims_folder: str, first_hour,
                              last_hour, out: str) -> DataFrame:
    """Hourly rolling 24-hour counts per label, kept current as news rows stream
    in.  The state is one count per (label, hour bucket); after each batch the
    buckets are spread over their 24 hour ends and written as a new version."""
    from feedmart.sources.tables import Tables
    t = Tables(spark, dims_folder)
    labelled = (lb.attach_labels(table_stream(spark, news_folder, "news").select("item_date", "categ_id"),
                                 t.categories, t.category_groups)
                .select(F.col("label").alias("categ_name"), "item_date"))
    buckets = report.hour_buckets(labelled)
    path = table_path(out, "rolling_24h_counts")
    run_available(buckets, f"{out}/_checkpoints/rolling_24h_counts",
                  lambda df, _: write_version(spark, report.rolling_from_buckets(df, first_hour, last_hour), path), "complete")
    return latest(spark, path)


def stream_source_marks(spark: SparkSession, news_folder: str, out: str) -> DataFrame:
    """Newest stored date per source, maintained as rows arrive; a max never moves back."""
    marks = table_stream(spark, news_folder, "news").groupBy("source_id").agg(F.max("item_date").alias("mark"))
    path = table_path(out, "source_marks")
    run_available(marks, f"{out}/_checkpoints/source_marks",
                  lambda df, _: write_version(spark, df, path), "complete")
    return latest(spark, path)


def stream_feed_health(spark: SparkSession, bodies_folder: str, dims_folder: str, out: str) -> DataFrame:
    """Fetch outcomes per feed URL as fetches land; a fetch landed twice counts once
    (the streaming dedup keeps the seen fetch keys in state)."""
    from feedmart.sources.tables import Tables
    sources = Tables(spark, dims_folder).sources
    fetches = table_stream(spark, bodies_folder, "feed_bodies").dropDuplicates(["poll_id", "source_url"])
    docs = fd.parse_documents(fetches)
    ok = F.col("status").isin("rss", "atom")
    per_url = docs.groupBy("source_url").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("status") == "fetch_error").alias("failed"),
        F.count_if(F.col("status").isin("malformed", "not_feed")).alias("broken"),
        F.count_if(ok & (F.size("entries") == 0)).alias("empty"),
        F.coalesce(F.sum(F.when(ok, F.size("entries"))), F.lit(0)).cast("long").alias("items"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok"))
    ids = sources.groupBy("source_url").agg(F.max("source_id").alias("source_id"))
    path = table_path(out, "feed_health")

    def write(df, batch_id):
        result = df.join(ids, "source_url", "left").select(
            "source_url", "source_id", "fetches", "failed", "broken", "empty", "items",
            "first_fetch", "last_fetch", "last_ok")
        write_version(spark, result, path)

    run_available(per_url, f"{out}/_checkpoints/feed_health", write, "complete")
    return latest(spark, path)


def stream_dedup(spark: SparkSession, news_folder: str, out: str) -> DataFrame:
    """A copy-free article table kept current as rows arrive in any order.

    Copies share their date, so each batch rewrites the days it touches, without copies, and
    commits them in place of the old ones, together with its own number.  A row beaten later by a
    lower id is gone from then on, a replayed batch changes nothing, and readers need no dedup.
    """
    store = Store(spark, out, out)

    def upsert(batch: DataFrame, number: int) -> None:
        if number <= store.state()["batch"]:
            return
        checkpoint_dir(spark)
        batch = batch.checkpoint()
        days = [r.day for r in batch.select(F.to_date("item_date").alias("day")).distinct().collect()]
        both = store.appended_news(days).unionByName(batch)
        store.commit({"news": dedup.deduplicate_news(both)}, without={"news": store.parts("news", days)}, batch=number)

    run_available(table_stream(spark, news_folder, "news"), f"{out}/_checkpoints/dedup", upsert)
    return store.appended_news()


def stream_category_summary(spark: SparkSession, news_folder: str, dims_folder: str, as_of,
                            out: str) -> DataFrame:
    """The per-label report kept current while news rows stream in.

    The streaming state is the (label, day, source) cube, whose size follows
    labels x days x sources rather than the article count; after each batch the
    report is derived from the whole cube and the summary table is written wide
    (one column pair per source) as a new version.
    """
    from feedmart.sources.tables import Tables
    t = Tables(spark, dims_folder)
    keys = report.collect_source_keys(t.sources)
    stream = table_stream(spark, news_folder, "news")
    labelled = (lb.attach_labels(stream.select("item_date", "source_id", "categ_id"), t.categories,
                                 t.category_groups)
                .select(F.col("label").alias("categ_name"), "item_date",
                        F.to_date("item_date").alias("day"), "source_id"))
    cube = report.summary_cube(labelled, as_of)
    path = table_path(out, "categories_summary")
    columns = mart.wide_columns([k for _, k in keys])

    def write(df, batch_id):
        summary = report.summary_from_cube(df, keys)
        write_version(spark, mart.to_wide(summary, columns), path)

    run_available(cube, f"{out}/_checkpoints/category_summary", write, "complete")
    return mart.from_wide(latest(spark, path))
