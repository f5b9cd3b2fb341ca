"""The per-label report and the measures it is made of.

Everything starts from one narrow scan of ``news`` (date, source, category),
labelled through a broadcast dimension join, and pre-aggregated to one row per
(label, day, source).  That cube is a few rows per label and day whatever the
data volume, so the later steps, and any hot label, cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import epoch_seconds, from_epoch_seconds, is_recent, iso_weekday, ntz
from feedmart.functions.text import column_base
from feedmart.operators.labels import attach_labels
from feedmart.schemas import WEEKDAY_COLUMNS

LABEL = "categ_name"


def labelled(news: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Narrow labelled articles: ``categ_name`` (the label), ``item_date``, ``day``, ``source_id``."""
    return (attach_labels(news.select("item_date", "source_id", "categ_id"), categories, groups)
            .select(F.col("label").alias(LABEL), "item_date",
                    F.to_date("item_date").alias("day"), "source_id"))


def daily_source_counts(news: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Articles per label, source and day."""
    return (labelled(news, categories, groups)
            .groupBy(LABEL, "source_id", "day").agg(F.count("*").alias("count")))


def article_counts(news: DataFrame) -> DataFrame:
    """Articles per category id, source and day: what the report needs of articles that no longer
    change, whatever labels their categories get later."""
    return (news.groupBy("categ_id", "source_id", F.to_date("item_date").alias("day"))
            .agg(F.count("*").alias("n")))


def cube_of_counts(counts: DataFrame, recent: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """The (label, day, source) cube from stored ``article_counts`` and the ``recent`` articles."""
    both = (counts.select("categ_id", "source_id", "day", "n", F.lit(0).cast("long").alias("n24"))
            .unionByName(article_counts(recent).select("categ_id", "source_id", "day", F.lit(0).cast("long").alias("n"),
                                                       F.col("n").alias("n24"))))
    return (attach_labels(both, categories, groups).groupBy(F.col("label").alias(LABEL), "day", "source_id")
            .agg(F.sum("n").alias("n"), F.sum("n24").alias("n24")))


def _cube(news, categories, groups, as_of) -> DataFrame:
    """Counts per (label, day, source): all articles and the recent ones."""
    return summary_cube(labelled(news, categories, groups), as_of)


def daily_counts(news: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Articles per label and calendar day."""
    return (labelled(news, categories, groups)
            .groupBy(LABEL, "day").agg(F.count("*").alias("count")))


def _weekday_sums(count: Column) -> list[Column]:
    return [F.coalesce(F.sum(F.when(iso_weekday(F.col("day")) == k, count)), F.lit(0)).cast("long").alias(name)
            for k, name in enumerate(WEEKDAY_COLUMNS, start=1)]


def _day_measures(per_day: DataFrame, n: str, group: str = LABEL) -> DataFrame:
    """From one row per (group, day): total, active days, busiest day (latest on a
    tie, via the maximum of (count, day)) and weekday counts."""
    return per_day.groupBy(group).agg(
        F.sum(n).cast("long").alias("total_count"),
        F.count("*").alias("active_days"),
        F.max(F.struct(F.col(n), F.col("day"))).getField("day").alias("max_date"),
        *_weekday_sums(F.col(n)))


def category_totals(news, categories, groups) -> DataFrame:
    return (labelled(news, categories, groups)
            .groupBy(LABEL).agg(F.count("*").alias("total_count")))


def recent_counts(news, categories, groups, as_of) -> DataFrame:
    return (labelled(news, categories, groups).groupBy(LABEL)
            .agg(F.count_if(is_recent(F.col("item_date"), as_of)).alias("total_count_24")))


def active_days(news, categories, groups) -> DataFrame:
    return (daily_counts(news, categories, groups).groupBy(LABEL)
            .agg(F.count("*").alias("active_days")))


def daily_average(news, categories, groups) -> DataFrame:
    """Articles per day that had any, truncated."""
    return (_day_measures(daily_counts(news, categories, groups), "count")
            .select(LABEL, F.expr("total_count div active_days").alias("avg_count")))


def peak_day(news, categories, groups) -> DataFrame:
    return _day_measures(daily_counts(news, categories, groups), "count").select(LABEL, "max_date")


def weekday_counts(news, categories, groups) -> DataFrame:
    return _day_measures(daily_counts(news, categories, groups), "count").select(LABEL, *WEEKDAY_COLUMNS)


def peak_rows(news, categories, groups) -> DataFrame:
    """Every day tying for a label's highest daily count.  The window runs over one
    row per (label, day)."""
    daily = daily_counts(news, categories, groups)
    peak = F.max("count").over(Window.partitionBy(LABEL))
    return (daily.withColumn("peak_count", peak)
            .where(F.col("count") == F.col("peak_count"))
            .select(LABEL, "day", "peak_count"))


def source_keys(sources: DataFrame) -> DataFrame:
    """Safe, unique summary key per source: the lower-cased name with characters
    outside a-z, 0-9, _ replaced by _, plus ``_<source_id>`` when that is empty,
    comes from a NULL name, or is shared by another source.  A name that equals a key made
    this way gets its id appended too."""
    base = column_base(F.col("source_name"))
    numbered = F.concat(F.coalesce(F.col("_base"), F.lit("")), F.lit("_"), F.col("source_id").cast("string"))
    shared = F.count("*").over(Window.partitionBy("_base")) > 1
    met = F.count("*").over(Window.partitionBy("column_name")) > 1
    return (sources.select("source_id", "source_name", base.alias("_base"))
            .withColumn("column_name", F.when(F.col("source_name").isNull() | (F.col("_base") == "") | shared, numbered)
                        .otherwise(F.col("_base")))
            .withColumn("column_name", F.when(met & (F.col("column_name") == F.col("_base")), numbered)
                        .otherwise(F.col("column_name")))
            .select("source_id", "column_name"))


def source_columns(sources: DataFrame) -> DataFrame:
    """The pair of summary columns each source gets."""
    return source_keys(sources).select(
        "source_id", "column_name",
        F.concat(F.lit("src_"), F.col("column_name"), F.lit("_count")).alias("count_column"),
        F.concat(F.lit("src_"), F.col("column_name"), F.lit("_count_24")).alias("recent_column"))


def collect_source_keys(sources: DataFrame) -> list[tuple[int, str]]:
    """(source_id, key) of every source, by id.  The sources table is a dimension
    (one row per registered feed) and the summary has a column pair per row, so its
    key list is what the driver needs to name the columns."""
    return [(r.source_id, r.column_name) for r in source_keys(sources).orderBy("source_id").collect()]


def _per_source_counts(cube: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """Per label: maps key -> count and key -> recent count over registered sources.

    Ids become keys through a literal map rather than a join, so this branch and
    the per-day branch share one cube and Spark reuses its shuffle (one scan of
    the facts); ids absent from the sources table drop out."""
    if keys:
        id_to_key = F.expr("map(" + ", ".join(f"CAST({int(i)} AS BIGINT), {_sql_text(k)}" for i, k in keys) + ")")
        key = F.try_element_at(id_to_key, F.col("source_id"))
    else:
        key = F.lit(None).cast("string")
    per_pair = (cube.groupBy(LABEL, "source_id").agg(F.sum("n").alias("n"), F.sum("n24").alias("n24"))
                .withColumn("key", key))
    # A filter on the key would be pushed into the scan, and the cube computed a second time.
    known = F.col("key").isNotNull()
    return per_pair.groupBy(LABEL).agg(
        F.map_from_entries(F.collect_list(F.when(known, F.struct("key", "n")))).alias("_src"),
        F.map_from_entries(F.collect_list(F.when(known, F.struct("key", "n24")))).alias("_src24"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(pairs, value_type: str) -> Column:
    """A literal map built from one SQL expression (one call, however many entries)."""
    body = ", ".join(f"{k}, CAST({v} AS {value_type})" for k, v in pairs)
    return F.expr(f"map({body})")


def _fill_keys(m: Column, keys: list[tuple[int, str]]) -> Column:
    """A map with an entry for every key, in key-list order; absent ones 0."""
    if not keys:
        return F.create_map().cast("map<string,bigint>")
    zeros = literal_map([(_sql_text(k), 0) for _, k in keys], "BIGINT")
    return F.map_zip_with(zeros, F.coalesce(m, F.create_map().cast("map<string,bigint>")),
                          lambda k, zero, v: F.coalesce(v, zero).cast("long"))


SUMMARY_COLUMNS = ["categ_name", "total_count", "src_counts", "total_count_24", "src_counts_24",
                   "avg_count", "max_date", *WEEKDAY_COLUMNS]


def category_summary(news: DataFrame, categories: DataFrame, groups: DataFrame,
                     sources: DataFrame, as_of, keys: list[tuple[int, str]] | None = None) -> DataFrame:
    """The per-label report, one row per label with articles (NULL label included).

    ``src_counts`` / ``src_counts_24`` map each source's key to its (recent) count,
    with an entry for every sources row.  The NULL label keeps its counts but has
    NULL ``max_date`` and weekday counts.  ``keys`` overrides the key list.
    """
    keys = collect_source_keys(sources) if keys is None else keys
    return summary_from_cube(_cube(news, categories, groups, as_of), keys)


def summary_cube(labelled_news: DataFrame, as_of) -> DataFrame:
    """The (label, day, source) cube of labelled articles: ``n`` and recent ``n24``."""
    return (labelled_news.groupBy(LABEL, "day", "source_id")
            .agg(F.count("*").alias("n"),
                 F.count_if(is_recent(F.col("item_date"), as_of)).alias("n24")))


def summary_from_cube(cube: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """The report from its (label, day, source) cube."""
    per_day = cube.groupBy(LABEL, "day").agg(F.sum("n").alias("n"), F.sum("n24").alias("n24"))
    measures = per_day.groupBy(LABEL).agg(
        F.sum("n").cast("long").alias("total_count"),
        F.sum("n24").cast("long").alias("total_count_24"),
        F.count("*").alias("active_days"),
        F.max(F.struct(F.col("n"), F.col("day"))).getField("day").alias("max_date"),
        *_weekday_sums(F.col("n")))
    per_source = _per_source_counts(cube, keys)
    joined = measures.join(per_source, measures[LABEL].eqNullSafe(per_source[LABEL]), "left") \
        .drop(per_source[LABEL])
    labelled_row = F.col(LABEL).isNotNull()
    return joined.select(
        LABEL, "total_count",
        _fill_keys(F.col("_src"), keys).alias("src_counts"),
        "total_count_24",
        _fill_keys(F.col("_src24"), keys).alias("src_counts_24"),
        F.expr("total_count div active_days").alias("avg_count"),
        F.when(labelled_row, F.col("max_date")).alias("max_date"),
        *[F.when(labelled_row, F.col(c)).alias(c) for c in WEEKDAY_COLUMNS])


def _explode_sources(cube: DataFrame, keys: list[tuple[int, str]], value: str, out: str) -> DataFrame:
    """One row per (label, registered source) from a per-label map keyed by id."""
    spark = cube.sparkSession
    ids = spark.createDataFrame([(i,) for i, _ in keys], "source_id long")
    per_pair = (cube.groupBy(LABEL, "source_id").agg(F.sum(value).alias("v"))
                .join(F.broadcast(ids), "source_id"))
    per_label = per_pair.groupBy(LABEL).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("source_id").cast("string"), "v"))).alias("m"))
    labels = cube.select(LABEL).distinct()
    full = labels.join(per_label, labels[LABEL].eqNullSafe(per_label[LABEL]), "left").drop(per_label[LABEL])
    id_keys = [(i, str(i)) for i, _ in keys]
    return (full.select(LABEL, F.explode(_fill_keys(F.col("m"), id_keys)).alias("sid", out))
            .select(LABEL, F.col("sid").cast("long").alias("source_id"), out))


def source_counts(news, categories, groups, sources) -> DataFrame:
    """Per (label with articles, sources row): that source's article count, 0 if none."""
    keys = collect_source_keys(sources)
    cube = _cube(news, categories, groups, "1970-01-01 00:00:00")
    return _explode_sources(cube, keys, "n", "count")


def recent_source_counts(news, categories, groups, sources, as_of) -> DataFrame:
    keys = collect_source_keys(sources)
    cube = _cube(news, categories, groups, as_of)
    return _explode_sources(cube, keys, "n24", "count_24")


def hour_buckets(labelled_news: DataFrame) -> DataFrame:
    """Labelled articles counted per (label, first whole hour at or after them):
    ``_h`` is that hour in hours since 1970-01-01."""
    first_end = F.ceil(epoch_seconds(F.col("item_date")) / F.lit(3600)).cast("long")
    return labelled_news.groupBy(LABEL, first_end.alias("_h")).agg(F.count("*").alias("n"))


def rolling_from_buckets(buckets: DataFrame, first_hour, last_hour) -> DataFrame:
    """Spread hour buckets over the 24 hour ends each belongs to, within
    [first_hour, last_hour], and sum them."""
    lo = epoch_seconds(ntz(first_hour))
    hi = epoch_seconds(ntz(last_hour))
    spread = buckets.select(LABEL, F.explode(F.sequence(F.col("_h"), F.col("_h") + 23)).alias("_h"), "n")
    hour_end = from_epoch_seconds(F.col("_h") * 3600)
    return (spread.where((F.col("_h") * 3600 >= lo) & (F.col("_h") * 3600 <= hi))
            .groupBy(LABEL, "_h").agg(F.sum("n").alias("count"))
            .select(LABEL, hour_end.alias("hour_end"), "count"))


def rolling_24h_counts(news, categories, groups, first_hour, last_hour) -> DataFrame:
    """Per label and whole hour h in [first_hour, last_hour]: articles with
    h - 1 day < item_date <= h.

    Articles are first counted per (label, first hour at or after them); each
    such bucket then feeds the 24 hours it belongs to.  Work is proportional to
    labels x hours, not to the article count.
    """
    return rolling_from_buckets(hour_buckets(labelled(news, categories, groups)), first_hour, last_hour)


def source_summary(news: DataFrame, sources: DataFrame, as_of) -> DataFrame:
    """The report's measures per source (sources rows and ids found in news)."""
    per_day = (news.select("source_id", "item_date", F.to_date("item_date").alias("day"))
               .groupBy("source_id", "day")
               .agg(F.count("*").alias("n"),
                    F.count_if(is_recent(F.col("item_date"), as_of)).alias("n24"),
                    F.max("item_date").alias("mark")))
    measures = per_day.groupBy("source_id").agg(
        F.sum("n").cast("long").alias("total_count"),
        F.sum("n24").cast("long").alias("total_count_24"),
        F.count("*").alias("active_days"),
        F.max(F.struct(F.col("n"), F.col("day"))).getField("day").alias("max_date"),
        F.max("mark").alias("mark"),
        *_weekday_sums(F.col("n")))
    names = sources.groupBy("source_id").agg(F.max("source_name").alias("source_name"))
    both = measures.join(names, "source_id", "full_outer")
    return both.select(
        "source_id", "source_name",
        F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"),
        F.coalesce("total_count_24", F.lit(0)).cast("long").alias("total_count_24"),
        F.expr("total_count div active_days").alias("avg_count"),
        "max_date", "mark",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in WEEKDAY_COLUMNS])


def recent_news(news: DataFrame, as_of) -> DataFrame:
    return (news.where(is_recent(F.col("item_date"), as_of))
            .select("item_id", "item_date", "source_id", "categ_id"))


def source_marks(news: DataFrame) -> DataFrame:
    """Newest stored date per source id (dangling ids included)."""
    return news.groupBy("source_id").agg(F.max("item_date").alias("mark"))
