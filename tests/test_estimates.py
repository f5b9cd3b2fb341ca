"""Estimates against exact answers, and the category model on held-out rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feedmart.operators import estimates, report
from feedmart.operators import entries as en
from feedmart.sources.tables import Tables


def _tables(spark, scale):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_urls_within_five_percent(spark, scale):
    news = _tables(spark, scale).news
    exact = {r.source_id: r.n for r in news.groupBy("source_id").agg(F.count_distinct("item_url").alias("n")).collect()}
    for r in estimates.approx_distinct_urls(news).collect():
        assert abs(r.distinct_urls - exact[r.source_id]) <= 0.05 * exact[r.source_id]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_daily_quantiles_have_the_right_rank(spark, scale):
    t = _tables(spark, scale)
    daily = {}
    for r in report.daily_counts(t.news, t.categories, t.category_groups).collect():
        daily.setdefault(r.categ_name, []).append(r["count"])
    got = estimates.approx_daily_quantiles(t.news, t.categories, t.category_groups).collect()
    assert len(got) == len(daily)
    for r in got:
        counts = sorted(daily[r.categ_name])
        n = len(counts)
        slack = max(1, math.floor(0.01 * n))
        for value, q in [(r.p50, 0.5), (r.p90, 0.9)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert any(abs(k - target) <= slack for k in ranks)


def test_top_categories_are_exact_counts(spark):
    fe = _tables(spark, "sf0.01").feed_entries
    exact = (en.distinct_entries(fe).where(F.col("category").isNotNull() & (F.col("category") != ""))
             .groupBy("category").count().collect())
    counts = sorted((r["count"] for r in exact), reverse=True)
    got = estimates.top_feed_categories(fe).collect()
    assert len(got) == min(20, len(exact))
    by_name = {r.category: r["count"] for r in exact}
    assert all(by_name[r.category] == r["count"] for r in got)
    assert min(r["count"] for r in got) == counts[len(got) - 1]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_predictions_beat_twice_the_majority_share(spark, scale):
    t = _tables(spark, scale)
    pred = estimates.predict_category(t.news, t.categories)
    known = {r.categ_id for r in t.categories.select("categ_id").collect()}
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= known
    held = t.news.join(pred, "item_id").where(F.col("categ_id").isNotNull())
    n = held.count()
    hits = held.where(F.col("categ_id") == F.col("predicted")).count()
    majority = held.groupBy("categ_id").count().agg(F.max("count")).first()[0]
    assert hits / n >= 2 * majority / n
    unlabelled = t.news.where(F.col("categ_id").isNull()).count()
    held_out = t.news.join(t.categories.select("categ_id"), "categ_id").where(F.col("item_id") % 10 == 0).count()
    assert pred.count() == unlabelled + held_out
