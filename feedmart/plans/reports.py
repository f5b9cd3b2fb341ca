"""Report jobs over a store folder: each reads the tables it needs and returns a DataFrame.

``as_of`` is the report time.  When not given it is taken from the
``feedmart.as_of`` setting, else :data:`DEFAULT_AS_OF`, the close of the store's
loaded history, where the five-minute feed polling takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import dedup, history, labels, report, search, stories
from feedmart.session import new_run_dir
from feedmart.sources.tables import Tables, table_path, write_new

DEFAULT_AS_OF = "2024-03-25 00:00:00"
#: First whole hour of the hourly rolling counts: one hour into the stored history.
DEFAULT_FIRST_HOUR = "2024-01-01 01:00:00"


def report_time(spark: SparkSession, as_of=None):
    return as_of or spark.conf.get("feedmart.as_of", None) or DEFAULT_AS_OF


def category_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The per-label report over all stored articles."""
    t = Tables(spark, folder)
    return report.category_summary(t.news, t.categories, t.category_groups, t.sources,
                                   report_time(spark, as_of))


def regrouped_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The per-label report after applying the user's category-to-group mapping."""
    t = Tables(spark, folder)
    regrouped = labels.set_category_groups(t.categories, t.category_mapping)
    return report.category_summary(t.news, regrouped, t.category_groups, t.sources,
                                   report_time(spark, as_of))


def label_news(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return labels.label_news(t.news, t.categories, t.category_groups)


def dangling_references(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return labels.dangling_references(t.news, t.sources, t.categories, t.category_groups)


def recent_news(spark, folder, as_of=None) -> DataFrame:
    return report.recent_news(Tables(spark, folder).news, report_time(spark, as_of))


def duplicate_rank(spark, folder) -> DataFrame:
    return dedup.duplicate_rank(Tables(spark, folder).news)


def duplicate_copies(spark, folder) -> DataFrame:
    return dedup.duplicate_copies(Tables(spark, folder).news)


def source_overlap(spark, folder) -> DataFrame:
    return dedup.source_overlap(Tables(spark, folder).news)


def category_totals(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.category_totals(t.news, t.categories, t.category_groups)


def source_counts(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.source_counts(t.news, t.categories, t.category_groups, t.sources)


def recent_counts(spark, folder, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return report.recent_counts(t.news, t.categories, t.category_groups, report_time(spark, as_of))


def recent_source_counts(spark, folder, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return report.recent_source_counts(t.news, t.categories, t.category_groups, t.sources,
                                       report_time(spark, as_of))


def active_days(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.active_days(t.news, t.categories, t.category_groups)


def daily_average(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.daily_average(t.news, t.categories, t.category_groups)


def daily_counts(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.daily_counts(t.news, t.categories, t.category_groups)


def daily_source_counts(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.daily_source_counts(t.news, t.categories, t.category_groups)


def peak_rows(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.peak_rows(t.news, t.categories, t.category_groups)


def peak_day(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.peak_day(t.news, t.categories, t.category_groups)


def weekday_counts(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return report.weekday_counts(t.news, t.categories, t.category_groups)


def rolling_24h_counts(spark, folder, first_hour=DEFAULT_FIRST_HOUR, last_hour=None) -> DataFrame:
    t = Tables(spark, folder)
    return report.rolling_24h_counts(t.news, t.categories, t.category_groups,
                                     first_hour, last_hour or report_time(spark))


def source_summary(spark, folder, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return report.source_summary(t.news, t.sources, report_time(spark, as_of))


def source_marks(spark, folder) -> DataFrame:
    return report.source_marks(Tables(spark, folder).news)


def source_columns(spark, folder) -> DataFrame:
    return report.source_columns(Tables(spark, folder).sources)


def approx_distinct_urls(spark, folder) -> DataFrame:
    from feedmart.operators import estimates
    return estimates.approx_distinct_urls(Tables(spark, folder).news)


def approx_daily_quantiles(spark, folder) -> DataFrame:
    from feedmart.operators import estimates
    t = Tables(spark, folder)
    return estimates.approx_daily_quantiles(t.news, t.categories, t.category_groups)


def approx_top_feed_categories(spark, folder) -> DataFrame:
    from feedmart.operators import estimates
    return estimates.top_feed_categories(Tables(spark, folder).feed_entries)


def predict_category(spark, folder) -> DataFrame:
    from feedmart.operators import estimates
    t = Tables(spark, folder)
    return estimates.predict_category(t.news, t.categories)


def category_variants(spark, folder) -> DataFrame:
    """Categories named like another one but for case and white space."""
    t = Tables(spark, folder)
    return labels.category_variants(t.categories, t.news)


def duplicate_sources(spark, folder) -> DataFrame:
    """Sources registered twice under URLs differing only by case or a trailing slash."""
    t = Tables(spark, folder)
    return labels.duplicate_sources(t.sources, t.news)


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.article_versions(Tables(spark, folder).news)


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    return history.trending_words(Tables(spark, folder).news)


def volume_anomalies(spark: SparkSession, folder: str, first_day="2024-01-29", last_day="2024-03-24") -> DataFrame:
    """Unusual days per source; the first day has four whole weeks of stored history before it."""
    return history.volume_anomalies(Tables(spark, folder).news, first_day, last_day)


def story_groups(spark: SparkSession, folder: str) -> DataFrame:
    return stories.story_groups(Tables(spark, folder).news)


def index_words(spark: SparkSession, folder: str, out: str) -> None:
    """Write the word index of the folder's articles to ``out``: which articles hold a word, in how
    many it occurs, and the length of every article.  Postings are sorted by word, so that a
    search skips most of them, in parts whose number grows with the words, not their size."""
    write_new(search.article_words(Tables(spark, folder).news), table_path(out, "article_words"))
    texts = spark.read.parquet(table_path(out, "article_words"))
    parts = 1 + (texts.agg(F.sum(F.size("words"))).first()[0] or 0) // search.PART_WORDS
    write_new(search.postings(texts).repartitionByRange(parts, "word", "item_id").sortWithinPartitions("word", "item_id"), table_path(out, "postings"))
    postings = spark.read.parquet(table_path(out, "postings"))
    write_new(postings.groupBy("word").agg(F.count("*").alias("articles")), table_path(out, "word_frequencies"))
    write_new(texts.agg(F.count("*").alias("articles"), F.avg(F.size("words")).alias("mean_length")), table_path(out, "index_totals"))


def search_index(queries: DataFrame, out: str, top: int = 10) -> DataFrame:
    """The best articles for each text in ``queries`` (search), from the index in ``out``."""
    index = {name: queries.sparkSession.read.parquet(table_path(out, name)) for name in ("postings", "word_frequencies", "index_totals")}
    totals = index["index_totals"].first()
    return search.search(queries, index["postings"], index["word_frequencies"], totals.articles, totals.mean_length or 1.0, top)


def search_news(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Index all articles, then search them for every category name."""
    out = out or new_run_dir(spark, "word_index")
    index_words(spark, folder, out)
    names = Tables(spark, folder).categories.where(F.col("categ_name").isNotNull()).select(F.col("categ_name").alias("search")).distinct()
    return search_index(names, out)
