"""Typed schemas of the store tables and of the feed landings."""

from pyspark.sql import types as T

NEWS = T.StructType([
    T.StructField("item_id", T.LongType(), False),
    T.StructField("item_date", T.TimestampNTZType(), False),
    T.StructField("item_title", T.StringType(), True),
    T.StructField("item_url", T.StringType(), True),
    T.StructField("item_description", T.StringType(), True),
    T.StructField("source_id", T.LongType(), False),
    T.StructField("categ_id", T.LongType(), True),
    T.StructField("author_id", T.LongType(), True),
])

SOURCES = T.StructType([
    T.StructField("source_id", T.LongType(), False),
    T.StructField("source_url", T.StringType(), True),
    T.StructField("source_name", T.StringType(), True),
])

CATEGORIES = T.StructType([
    T.StructField("categ_id", T.LongType(), False),
    T.StructField("categ_group_id", T.LongType(), True),
    T.StructField("categ_name", T.StringType(), True),
])

CATEGORY_GROUPS = T.StructType([
    T.StructField("categ_group_id", T.LongType(), False),
    T.StructField("categ_group_name", T.StringType(), True),
])

AUTHORS = T.StructType([
    T.StructField("author_id", T.LongType(), False),
    T.StructField("author_name", T.StringType(), True),
])

CATEGORY_MAPPING = T.StructType([
    T.StructField("categ_name", T.StringType(), False),
    T.StructField("categ_group_id", T.LongType(), True),
])

SOURCE_CONFIG = T.StructType([
    T.StructField("config_id", T.LongType(), False),
    T.StructField("set_at", T.TimestampNTZType(), False),
    T.StructField("text", T.StringType(), False),
])

MART_COLUMNS = T.StructType([
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
])

FEED_BODIES = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("source_url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

FEED_ENTRIES = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("source_url", T.StringType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("link", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("published", T.StringType(), True),
])

#: The five store tables, in creation order.
STORE_TABLES = {
    "news": NEWS,
    "sources": SOURCES,
    "categories": CATEGORIES,
    "category_groups": CATEGORY_GROUPS,
    "authors": AUTHORS,
}

#: Every table a store folder may hold.
ALL_TABLES = dict(STORE_TABLES, category_mapping=CATEGORY_MAPPING,
                  source_config=SOURCE_CONFIG, mart_columns=MART_COLUMNS,
                  feed_bodies=FEED_BODIES, feed_entries=FEED_ENTRIES, late_bodies=FEED_BODIES)

WEEKDAY_COLUMNS = ["mon_count", "tue_count", "wed_count", "thu_count",
                   "fri_count", "sat_count", "sun_count"]
