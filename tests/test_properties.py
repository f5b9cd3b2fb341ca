"""Properties over generated stores: dedup and ranking against plain Python,
report invariants, partitioning independence, and the report's plan."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedmart.operators import dedup, report
from feedmart.schemas import CATEGORIES, CATEGORY_GROUPS, NEWS, SOURCES
from feedmart.sources.tables import Tables

from compare import assert_same, rows_of

AS_OF = "2024-01-10 12:00:00"
DAYS = [dt.datetime(2024, 1, d, h) for d in (1, 2, 7, 9, 10, 11) for h in (0, 12)]
URLS = [None, "", "u1", "U1", "u1 ", "u2"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(URLS), st.integers(1, 4),
              st.one_of(st.none(), st.integers(1, 5))),
    min_size=1, max_size=40)


def _news(spark, rows):
    data = [(i + 1, d, None, u, None, s, c, None) for i, (d, u, s, c) in enumerate(rows)]
    return spark.createDataFrame(data, NEWS)


def _brute_dedup(rows):
    kept = []
    for i, (d, u, s, c) in enumerate(rows, start=1):
        if u is None or not any(u2 == u and d2 == d for d2, u2, _, _ in rows[: i - 1]):
            kept.append(i)
    return sorted(kept)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_dedup_and_rank_match_plain_python(spark, rows):
    news = _news(spark, rows)
    assert sorted(r.item_id for r in dedup.deduplicate_news(news).collect()) == _brute_dedup(rows)
    ranks = {r.item_id: (r.dup_rank, r.group_size) for r in dedup.duplicate_rank(news).collect()}
    for i, (d, u, _, _) in enumerate(rows, start=1):
        if u is None:
            assert ranks[i] == (None, None)
        else:
            same = [j for j, (d2, u2, _, _) in enumerate(rows, start=1) if u2 == u and d2 == d]
            assert ranks[i] == (same.index(i) + 1, len(same))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_report_invariants(spark, rows):
    news = _news(spark, rows)
    sources = spark.createDataFrame([(1, "https://a.example", "a"), (2, "https://b.example", "b"),
                                     (3, "https://c.example", "c")], SOURCES)
    groups = spark.createDataFrame([(1, "G"), (2, None)], CATEGORY_GROUPS)
    categories = spark.createDataFrame([(1, 1, "x"), (2, 1, "y"), (3, None, "G"), (4, 2, "z"), (5, 9, "w")],
                                       CATEGORIES)
    got = report.category_summary(news, categories, groups, sources, AS_OF).collect()
    assert sum(r.total_count for r in got) == len(rows)
    for r in got:
        assert sum(r.src_counts.values()) <= r.total_count
        assert sum(r.src_counts_24.values()) <= r.total_count_24 <= r.total_count
        assert set(r.src_counts) == {"a", "b", "c"}
        if r.categ_name is not None:
            weekdays = [r.mon_count, r.tue_count, r.wed_count, r.thu_count, r.fri_count, r.sat_count, r.sun_count]
            assert sum(weekdays) == r.total_count
        else:
            assert r.max_date is None and r.mon_count is None


def test_report_ignores_partitioning(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    one = report.category_summary(t.news.coalesce(1), t.categories, t.category_groups, t.sources, AS_OF)
    many = report.category_summary(t.news.repartition(13), t.categories, t.category_groups, t.sources, AS_OF)
    assert_same(rows_of(one), rows_of(many))


def test_report_plan_is_narrow_and_jvm_only(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    df = report.category_summary(t.news, t.categories, t.category_groups, t.sources, AS_OF)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    physical = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<item_date:timestamp_ntz,source_id:bigint,categ_id:bigint>" in physical or \
        "item_date:timestamp_ntz,source_id:bigint,categ_id:bigint" in physical


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from feedmart.plans import ingest, reports
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    jobs = [reports.category_summary, reports.rolling_24h_counts, ingest.parse_published, ingest.take_new_items]
    results = {}
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            for job in jobs:
                results.setdefault(job.__name__, []).append(rows_of(job(spark, folder)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, runs in results.items():
        assert runs[0] == runs[1] == runs[2], name
