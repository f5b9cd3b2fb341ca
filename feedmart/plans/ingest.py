"""Ingest jobs: the steps of loading feed entries into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import dedup, entries as en, loading, report
from feedmart.operators.loading import load_runs
from feedmart.session import checkpoint_dir, new_run_dir
from feedmart.sources import feeds as fd
from feedmart.sources.store import Store
from feedmart.sources.tables import Tables, read_table, table_path, write_new


def parse_published(spark: SparkSession, folder: str) -> DataFrame:
    return en.parse_published_texts(Tables(spark, folder).feed_entries)


def rejected_entries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine entries with an unusable date: written apart, then returned."""
    out = out or new_run_dir(spark, "rejected_entries")
    write_new(en.rejected_entries(Tables(spark, folder).feed_entries), table_path(out, "rejected_entries"))
    return spark.read.parquet(table_path(out, "rejected_entries"))


def resolve_source_ids(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return en.resolve_source_ids(t.feed_bodies, t.sources)


def resolve_category_ids(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return en.resolve_category_ids(t.feed_entries, t.categories)


def take_new_items(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return en.take_new_items(t.feed_entries, t.news, t.sources)


def take_new_items_filter(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return en.take_new_items_filter(t.feed_entries, t.news, t.sources)


def lost_entries(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return en.lost_entries(t.feed_entries, t.news, t.sources)


def fill_category(spark, folder) -> DataFrame:
    return en.fill_category(Tables(spark, folder).feed_entries)


def assign_ids(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return en.assign_ids(t.feed_entries, t.news)


def register_sources(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Register every fetched URL the sources table lacks; write and return the table."""
    t = Tables(spark, folder)
    out = out or new_run_dir(spark, "register_sources")
    write_new(en.register_sources(t.sources, t.feed_bodies), table_path(out, "sources"))
    return read_table(spark, out, "sources")


def register_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Register category names first seen in newly kept entries; write and return."""
    t = Tables(spark, folder)
    out = out or new_run_dir(spark, "register_categories")
    grown = en.register_categories(t.categories, t.feed_entries, t.news, t.sources)
    write_new(grown, table_path(out, "categories"))
    return read_table(spark, out, "categories")


def incremental_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Dated entries that repeat neither a stored article nor an earlier entry."""
    t = Tables(spark, folder)
    dated = (en.with_dates(en.distinct_entries(t.feed_entries)).where(F.col("item_date").isNotNull())
             .select(*en.ENTRY_KEY, "link", "item_date"))
    return dedup.drop_repeats(dated, en.ENTRY_KEY, t.news).select(*en.ENTRY_KEY, "link", "item_date")


def apply_batch(store: Store, entries: DataFrame, fetched_urls: DataFrame, broken: DataFrame | None = None,
                since: int | None = None, load: dict | None = None) -> None:
    """Load one batch of runs into ``store`` with a single commit, on top of what it held after
    commit ``since`` (by default, what it holds).  With ``load`` the batch can be taken back later,
    for which its entries are kept."""
    held = store if since is None else Store(store.spark, store.base.folder, store.out, since)
    entries, fetched = entries.checkpoint(), fetched_urls.distinct()
    marks = held.read("marks") if held.parts("marks") else None
    result = load_runs(entries, held.news(), held.sources(), held.categories(), fetched, marks=marks, news_on=held.news)
    tables = {name: result[name] for name in ("news", "sources", "categories", "marks")}
    tables |= {"rejected_entries": result["rejected"], "fetches": fetched, "daily": report.article_counts(result["news"])}
    if broken is not None:
        tables["broken_feeds"] = broken
    if load is not None:
        tables["entries"] = entries
    store.commit(tables, since=since, load=load)


def unapplied(store: Store, runs: DataFrame) -> DataFrame:
    """The rows of fetches that the store has not applied yet."""
    return runs.join(store.applied_fetches(), ["poll_id", "source_url"], "left_anti")


def ingest_new_bodies(store: Store, bodies: DataFrame) -> bool:
    """Parse and load the fetches of ``bodies`` that the store has not applied yet, however old
    their polls are.  False when there are none."""
    checkpoint_dir(bodies.sparkSession)
    docs = fd.parse_documents(fd.distinct_fetches(unapplied(store, bodies))).checkpoint()
    if docs.isEmpty():
        return False
    apply_batch(store, fd.entries_of(docs).drop("categories"), docs.select("poll_id", "source_url"), fd.broken_of(docs))
    return True


def ingest_in_order(store: Store, bodies: DataFrame) -> None:
    """Load fetches as they arrive, with the result of loading all of them in the order of their
    polls.  A poll no newer than those loaded before takes their loads back and joins them, as
    long as nothing but such loads was committed since; else it is applied on top."""
    checkpoint_dir(bodies.sparkSession)
    docs = fd.parse_documents(fd.distinct_fetches(unapplied(store, bodies))).checkpoint()
    first, last = docs.agg(F.min("poll_id"), F.max("poll_id")).first()
    if first is None:
        return
    entries, fetched, broken = fd.entries_of(docs).drop("categories"), docs.select("poll_id", "source_url"), fd.broken_of(docs)
    since = next((load["since"] for load in store.state()["loads"] if load["last_poll"] >= first), None)
    if since is not None:
        def taken_back(name: str, like: DataFrame) -> DataFrame:
            kept = {folder for folder, _ in store.state(since)["tables"].get(name, [])}
            folders = [f"{store.out}/{folder}" for folder, _ in store.parts(name) if folder not in kept]
            return like.unionByName(store.spark.read.parquet(*folders).select(*like.columns))
        entries, fetched, broken = taken_back("entries", entries), taken_back("fetches", fetched), taken_back("broken_feeds", broken)
        last = fetched.agg(F.max("poll_id")).first()[0]
    apply_batch(store, entries, fetched, broken, since,
                {"since": store.last() if since is None else since, "last_poll": last})


def ingest_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the folder's landed fetches into a store started from its tables;
    returns the appended article rows.  Each fetch is applied once: loading the same
    landing again adds nothing, and fetches landed later are loaded by the next run."""
    store = Store(spark, folder, out or new_run_dir(spark, "ingest_batch"))
    ingest_new_bodies(store, Tables(spark, folder).feed_bodies)
    return store.appended_news()


def load_entries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the folder's already-parsed entries run by run; returns the appended rows."""
    store = Store(spark, folder, out or new_run_dir(spark, "load_entries"))
    entries = unapplied(store, Tables(spark, folder).feed_entries)
    if not entries.isEmpty():
        apply_batch(store, entries, entries.select("poll_id", "source_url"))
    return store.appended_news()


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every fetch of both landings of the folder, loaded together as one batch."""
    t = Tables(spark, folder)
    checkpoint_dir(spark)
    docs = fd.parse_documents(fd.distinct_fetches(fd.combine_feeds(t.feed_bodies, t.late_bodies))).checkpoint()
    result = load_runs(fd.entries_of(docs).drop("categories").checkpoint(), t.news, t.sources, t.categories,
                       docs.select("poll_id", "source_url"))
    return loading.load_report(docs, result)
