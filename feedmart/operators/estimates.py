"""Cheap estimates at scale, and category prediction from article text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.text import has_text
from feedmart.operators import entries as en
from feedmart.operators.report import LABEL, daily_counts

#: Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Rank accuracy of the quantile sketch: error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_urls(news: DataFrame) -> DataFrame:
    """Per source: estimated number of distinct non-NULL URLs, one HyperLogLog++
    sketch per source merged across partitions."""
    return news.groupBy("source_id").agg(
        F.approx_count_distinct("item_url", rsd=DISTINCT_RSD).cast("double").alias("distinct_urls"))


def approx_daily_quantiles(news, categories, groups) -> DataFrame:
    """Per label: approximate median and 90th percentile of its daily counts."""
    daily = daily_counts(news, categories, groups)
    q = F.percentile_approx("count", [0.5, 0.9], QUANTILE_ACCURACY)
    return (daily.groupBy(LABEL).agg(q.alias("q"))
            .select(LABEL, F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")))


def top_feed_categories(entries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty category texts of distinct entries.

    Category names are few, so partially aggregated exact counts are cheaper
    than a sketch and well within any error bound; only the ``k`` largest
    reach the driver."""
    counts = (en.distinct_entries(entries).where(has_text(F.col("category")))
              .groupBy("category").agg(F.count("*").alias("count")))
    return counts.orderBy(F.col("count").desc(), F.col("category")).limit(k)


TOKENS = r"[^\p{L}\p{N}]+"


def _text(news: DataFrame) -> DataFrame:
    """The text a category is learnt from: the headline and the whole description."""
    return news.withColumn("_text", F.lower(F.concat_ws(" ", "item_title", "item_description")))


def predict_category(news: DataFrame, categories: DataFrame, num_features: int = 1 << 14,
                     holdout_modulus: int = 10) -> DataFrame:
    """Learn categories from headlines and descriptions; predict one for articles
    without a category and for held-out labelled ones (``item_id % holdout_modulus == 0``).

    A complement naive Bayes model (robust to the skewed class sizes) over hashed
    term counts, trained with Spark ML
    on the executors: the tokenizer, hashing and per-class term sums all run as
    distributed jobs, and only the model (classes x features) is collected.  The
    aggregation buffer of each task is also classes x features doubles, so the
    feature space is kept at 2^14 buckets: about 30 MB for 240 categories.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    known = categories.select("categ_id").distinct().withColumn("_known", F.lit(True))
    rows = (_text(news.select("item_id", "item_title", "item_description", "categ_id"))
            .join(known, "categ_id", "left"))
    labelled = rows.where(F.col("_known"))
    held_out = (F.col("item_id") % holdout_modulus) == 0
    train = labelled.where(~held_out).withColumn("_class", F.col("categ_id").cast("string"))
    score = rows.where(F.col("categ_id").isNull() | (F.col("_known") & held_out))
    # Classes are indexed densely over the categories seen in training, so no
    # empty class (with a uniform word distribution) can win on long texts.
    indexer = StringIndexer(inputCol="_class", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKENS, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="complement"),
        IndexToString(inputCol="prediction", outputCol="_predicted", labels=indexer.labels),
    ])
    model = pipeline.fit(indexer.transform(train))
    return model.transform(score).select("item_id", F.col("_predicted").cast("long").alias("predicted"))


def source_lag(docs_entries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per feed URL, how long after publication its items first arrived.

    An item is a distinct (source URL, link) with a readable date; its lag is
    the time from that date to the earliest fetch that delivered it, in
    minutes (negative for future-dated items).  Reported: items, median and
    90th-percentile lag (percentile sketch) and the largest lag."""
    from feedmart.functions.dates import epoch_seconds, with_item_date
    dated = (with_item_date(docs_entries, "published", "item_date")
             .where(F.col("item_date").isNotNull() & F.col("link").isNotNull())
             .join(fetches.select("poll_id", "source_url", "fetched_at"), ["poll_id", "source_url"]))
    first = dated.groupBy("source_url", "link").agg(
        F.min(F.struct("fetched_at", "item_date")).alias("f"))
    lag = ((epoch_seconds(F.col("f.fetched_at")) - epoch_seconds(F.col("f.item_date"))) / 60.0)
    q = F.percentile_approx(lag, [0.5, 0.9], QUANTILE_ACCURACY)
    return (first.groupBy("source_url")
            .agg(F.count("*").alias("items"), q.alias("q"), F.max(lag).alias("max_lag_minutes"))
            .select("source_url", "items", F.col("q")[0].alias("median_lag_minutes"),
                    F.col("q")[1].alias("p90_lag_minutes"), "max_lag_minutes"))
