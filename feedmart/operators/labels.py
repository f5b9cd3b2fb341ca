"""Report labels: an article's category group name, else its category name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def category_labels(categories: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per category: ``categ_id``, its stored ``categ_group_id`` and its
    ``label`` (the group's name when that group exists and is named, else the
    category's own name).  Names are compared and kept as exact text."""
    g = groups.select("categ_group_id", "categ_group_name")
    return (categories.select("categ_id", "categ_group_id", "categ_name")
            .join(g, "categ_group_id", "left")
            .select("categ_id", "categ_group_id",
                    F.coalesce("categ_group_name", "categ_name").alias("label")))


def attach_labels(news: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """``news`` plus ``categ_group_id`` and ``label``; NULL label when the category
    is NULL or unknown.  The label table is a dimension: the planner broadcasts it
    by its size statistics."""
    return news.join(category_labels(categories, groups), "categ_id", "left")


def label_news(news: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Every article (copies included) with its report label in ``categ_name``."""
    return (attach_labels(news.select("item_id", "categ_id"), categories, groups)
            .select("item_id", "categ_id", "categ_group_id", F.col("label").alias("categ_name")))


def set_category_groups(categories: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a user's name-to-group mapping to every category of that exact name.

    A mapped category takes the mapping's group id even when it names no existing
    group (or is NULL); unmapped categories keep theirs; unmatched mapping rows do
    nothing."""
    m = mapping.select("categ_name", F.col("categ_group_id").alias("_mapped"), F.lit(True).alias("_hit"))
    return (categories.join(m, "categ_name", "left")
            .select("categ_id",
                    F.when(F.col("_hit"), F.col("_mapped")).otherwise(F.col("categ_group_id"))
                    .alias("categ_group_id"),
                    "categ_name"))


def dangling_references(news: DataFrame, sources: DataFrame, categories: DataFrame,
                        groups: DataFrame) -> DataFrame:
    """Stored ids that point at nothing, with how many rows refer to them."""
    def missing(refs: DataFrame, col: str, known: DataFrame, key: str, kind: str) -> DataFrame:
        counted = refs.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("refs"))
        keys = known.select(F.col(key).alias(col)).distinct()
        return (counted.join(keys, col, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col(col).alias("ref_id"), "refs"))

    return (missing(news, "source_id", sources, "source_id", "source")
            .unionByName(missing(news, "categ_id", categories, "categ_id", "category"))
            .unionByName(missing(categories, "categ_group_id", groups, "categ_group_id", "group")))


def normalized_name(name):
    """A category name lower-cased, with runs of white space collapsed to one
    space and removed at both ends."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"\s+", " "), r"^ | $", "")


def category_variants(categories: DataFrame, news: DataFrame) -> DataFrame:
    """Categories whose name equals another category's except for case and white
    space, with their article counts: candidates for one group in the mapping.
    The window runs over the categories dimension, partitioned by the normalised
    name; article counts are one partially aggregated pass over news."""
    from pyspark.sql import Window
    named = categories.where(F.col("categ_name").isNotNull()).select(
        "categ_id", "categ_name", normalized_name(F.col("categ_name")).alias("normalized_name"))
    variants = (named.withColumn("_names", F.size(F.collect_set("categ_name").over(
        Window.partitionBy("normalized_name"))))
        .where(F.col("_names") > 1).drop("_names"))
    articles = news.groupBy("categ_id").agg(F.count("*").alias("articles"))
    return (variants.join(articles, "categ_id", "left")
            .select("normalized_name", "categ_id", "categ_name",
                    F.coalesce("articles", F.lit(0)).cast("long").alias("articles")))


def normalized_url(url):
    """A feed URL in lower case without its trailing slashes."""
    return F.rtrim(F.lower(url), F.lit("/"))


def retired_sources(sources: DataFrame) -> DataFrame:
    """(source_id, kept_id): every source registered again under another spelling of its URL, and the
    source with the lowest id that stays in its place."""
    from pyspark.sql import Window
    same = Window.partitionBy(normalized_url(F.col("source_url")))
    return (sources.where(F.col("source_url").isNotNull())
            .select("source_id", F.min("source_id").over(same).alias("kept_id")).where(F.col("source_id") > F.col("kept_id")))


def moved_to_kept(rows: DataFrame, retired: DataFrame) -> DataFrame:
    """``rows`` with the source that stays in place of each retired one."""
    return (rows.join(retired, "source_id", "left").withColumn("source_id", F.coalesce("kept_id", "source_id"))
            .select(*rows.columns))


def duplicate_sources(sources: DataFrame, news: DataFrame) -> DataFrame:
    """Registered sources whose URL equals another source's but for case and
    trailing slashes, with their article counts, so that one of them can be
    retired.  The window runs over the sources dimension."""
    from pyspark.sql import Window
    keyed = (sources.where(F.col("source_url").isNotNull())
             .select("source_id", "source_url", normalized_url(F.col("source_url")).alias("normalized_url")))
    shared = keyed.withColumn("_n", F.count("*").over(Window.partitionBy("normalized_url"))).where("_n > 1")
    articles = news.groupBy("source_id").agg(F.count("*").alias("articles"))
    return (shared.join(articles, "source_id", "left")
            .select("normalized_url", "source_id", "source_url",
                    F.coalesce("articles", F.lit(0)).cast("long").alias("articles")))
