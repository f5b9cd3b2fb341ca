"""Feed entries on their way into the store: dates, marks, the cut, categories, ids.

A *run* is one fetch (poll_id, source_url); its entries are ordered by ``pos``
(0 = first in the document).  Feeds list their newest items first, so a run is
cut at its source's high-water mark: entries are kept until the first one
strictly older than the newest stored date of that source.  Runs are small (a
feed lists 15 to 40 items), so per-run windows are cheap, and all lookups
against sources, categories and marks are joins with dimension-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import with_date_reason, with_item_date
from feedmart.functions.text import has_text, source_name
from feedmart.operators.common import running_offsets, sequence_ids, small_side
from feedmart.operators.report import source_marks

RUN = ["poll_id", "source_url"]
ENTRY_KEY = ["poll_id", "source_url", "pos"]


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Repeated entry rows count once."""
    return entries.dropDuplicates(ENTRY_KEY)


def with_dates(entries: DataFrame) -> DataFrame:
    return with_item_date(entries, "published", "item_date")


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries whose date is missing or unreadable, with the reason."""
    return (with_date_reason(distinct_entries(entries).select(*ENTRY_KEY, "published"))
            .where(F.col("reason").isNotNull()))


def parse_published_texts(entries: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text with its parsed UTC timestamp."""
    texts = entries.select("published").where(F.col("published").isNotNull()).distinct()
    return with_item_date(texts, "published", "item_date")


def resolve_source_ids(urls: DataFrame, sources: DataFrame) -> DataFrame:
    """Each distinct URL with the highest source id registered under exactly that URL."""
    ids = sources.groupBy("source_url").agg(F.max("source_id").alias("source_id"))
    return urls.select("source_url").distinct().join(ids, "source_url", "left")


def resolve_category_ids(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Each distinct non-empty category text with the highest id of that exact name."""
    ids = categories.groupBy("categ_name").agg(F.max("categ_id").alias("categ_id"))
    names = entries.select("category").where(has_text(F.col("category"))).distinct()
    return (names.join(ids, names["category"] == ids["categ_name"], "left")
            .select("category", "categ_id"))


def run_marks(runs: DataFrame, news: DataFrame, sources: DataFrame) -> DataFrame:
    """Each run's source id and mark (newest stored date of that source, NULL if none)."""
    ids = resolve_source_ids(runs, sources)
    return ids.join(source_marks(news), "source_id", "left")


def cut_runs(entries: DataFrame, news: DataFrame, sources: DataFrame) -> DataFrame:
    """Dated entries with their run's ``mark`` and ``first_old_pos``: the first
    position holding an entry strictly older than the mark (NULL if none).
    Entries whose date does not parse are left out and never stop the cut."""
    dated = with_dates(distinct_entries(entries)).where(F.col("item_date").isNotNull())
    marks = run_marks(dated.select("source_url").distinct(), news, sources)
    run = Window.partitionBy(*RUN)
    old_pos = F.min(F.when(F.col("item_date") < F.col("mark"), F.col("pos"))).over(run)
    return (dated.join(small_side(marks), "source_url", "left")
            .withColumn("first_old_pos", old_pos))


OUT = [*ENTRY_KEY, "item_date", "link", "title", "category"]


def take_new_items(entries, news, sources, mode: str = "prefix") -> DataFrame:
    """Each run's entries from the top until the first one older than the mark
    (``mode='prefix'``), or every entry not older than it (``mode='filter'``)."""
    if mode == "filter":
        return take_new_items_filter(entries, news, sources)
    if mode != "prefix":
        raise ValueError(f"unknown cut mode {mode!r}")
    cut = cut_runs(entries, news, sources)
    return cut.where(F.col("first_old_pos").isNull() | (F.col("pos") < F.col("first_old_pos"))).select(*OUT)


def take_new_items_filter(entries, news, sources) -> DataFrame:
    """Every entry not older than the mark, wherever it sits in the feed."""
    cut = cut_runs(entries, news, sources)
    return cut.where(F.col("mark").isNull() | (F.col("item_date") >= F.col("mark"))).select(*OUT)


def lost_entries(entries, news, sources) -> DataFrame:
    """Entries new by date that the cut drops because an older entry came first."""
    cut = cut_runs(entries, news, sources)
    return (cut.where((F.col("pos") > F.col("first_old_pos")) & (F.col("item_date") >= F.col("mark")))
            .select(*OUT, "first_old_pos"))


def fill_category(entries: DataFrame, mode: str = "carry") -> DataFrame:
    """An entry without a category (NULL or empty) takes the nearest earlier one's
    in its run; NULL when none has one.  ``mode='null'`` turns the carry off."""
    own = F.when(has_text(F.col("category")), F.col("category"))
    if mode == "null":
        return distinct_entries(entries).select(*ENTRY_KEY, "category", own.alias("filled_category"))
    if mode != "carry":
        raise ValueError(f"unknown category mode {mode!r}")
    before = Window.partitionBy(*RUN).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (distinct_entries(entries)
            .select(*ENTRY_KEY, "category", F.last(own, ignorenulls=True).over(before).alias("filled_category")))


def register_sources(sources: DataFrame, urls: DataFrame) -> DataFrame:
    """The sources table grown by every URL of ``urls`` (with ``poll_id``) that no
    row has exactly; new ids continue from the maximum, in order of the URL's
    first poll, then URL."""
    first_seen = urls.groupBy("source_url").agg(F.min("poll_id").alias("first_poll"))
    known = sources.select("source_url").where(F.col("source_url").isNotNull()).distinct()
    unseen = first_seen.join(known, "source_url", "left_anti")
    top = sources.agg(F.coalesce(F.max("source_id"), F.lit(0)).alias("m")).first()["m"]
    added = sequence_ids(unseen, ["first_poll", "source_url"], top + 1, "source_id")
    return sources.select("source_id", "source_url", "source_name").unionByName(
        added.select("source_id", "source_url", source_name(F.col("source_url")).alias("source_name")))


def register_names(categories: DataFrame, names: DataFrame) -> DataFrame:
    """The categories table grown by every name of ``names`` (with ``order`` struct of
    first appearance) no row has exactly: NULL group, ids from the maximum up."""
    first_seen = names.groupBy("categ_name").agg(F.min("order").alias("order"))
    known = categories.select("categ_name").where(F.col("categ_name").isNotNull()).distinct()
    unseen = first_seen.join(known, "categ_name", "left_anti").select(
        "categ_name", "order.poll_id", "order.source_url", "order.pos")
    top = categories.agg(F.coalesce(F.max("categ_id"), F.lit(0)).alias("m")).first()["m"]
    added = sequence_ids(unseen, ENTRY_KEY, top + 1, "categ_id")
    return categories.select("categ_id", "categ_group_id", "categ_name").unionByName(
        added.select("categ_id", F.lit(None).cast("long").alias("categ_group_id"), "categ_name"))


def register_categories(categories, entries, news, sources) -> DataFrame:
    """Categories of newly kept entries (by the cut) that are not yet known."""
    kept = take_new_items(entries, news, sources).where(has_text(F.col("category")))
    names = kept.select(F.col("category").alias("categ_name"), F.struct(*ENTRY_KEY).alias("order"))
    return register_names(categories, names)


def assign_ids(entries: DataFrame, news: DataFrame) -> DataFrame:
    """Fresh article ids for every storable entry, above all stored ids and
    increasing in (poll_id, source_url, pos) order.

    Each run gets an offset from a distributed prefix sum over the per-run table
    of ``max(pos) + 1``; an entry's id is the stored maximum + 1 + offset + pos.
    No window ever spans the entries themselves.
    """
    dated = with_dates(distinct_entries(entries)).where(F.col("item_date").isNotNull())
    runs = dated.groupBy(*RUN).agg((F.max("pos") + 1).cast("long").alias("size"))
    offsets = running_offsets(runs, RUN, "size")
    top = news.agg(F.coalesce(F.max("item_id"), F.lit(0)).alias("m")).first()["m"]
    return (dated.join(offsets.select(*RUN, "offset"), RUN)
            .select(*ENTRY_KEY, (F.lit(top + 1) + F.col("offset") + F.col("pos")).cast("long").alias("item_id")))
