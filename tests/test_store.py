"""The lasting store: its log of commits, streams in any order of arrival, and whole cycles."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmart.operators import labels, report
from feedmart.plans.streams import ingest_stream
from feedmart.schemas import CATEGORIES, CATEGORY_GROUPS, NEWS, SOURCES
from feedmart.sources.tables import Tables

from compare import rows_of
from conftest import data_dir


def news_rows(spark, rows):
    """(id, time, url, source, category) as articles; all made up."""
    return spark.createDataFrame([(i, dt.datetime.fromisoformat(at), f"t{i}", url, None, source, category, None)
                                  for i, at, url, source, category in rows], NEWS)


def counted(store):
    return {r.item_id for r in store.appended_news().collect()}


def land(folder, name, table, k):
    folder.joinpath(f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet" / f"part-{k:03}.parquet")


def without_ids(df):
    return rows_of(df.drop("item_id"))


AS_OF = "2024-04-01 00:00:00"


def test_the_report_of_a_few_articles(spark):
    """Expected rows worked out by hand, with a source named like the key made for another."""
    sources = spark.createDataFrame([(1, "a", "news"), (2, "b", "news"), (3, "c", "news_1")], SOURCES)
    categories = spark.createDataFrame([(1, 7, "War"), (2, None, "Sport"), (3, 8, "Film")], CATEGORIES)
    groups = spark.createDataFrame([(7, "World"), (8, None)], CATEGORY_GROUPS)
    news = news_rows(spark, [(1, "2024-03-04 10:00:00", "a", 1, 1), (2, "2024-03-04 11:00:00", "b", 2, 1),
                             (3, "2024-03-05 00:00:01", "c", 3, 1), (4, "2024-03-05 12:00:00", "d", 9, 2),
                             (5, "2024-03-10 12:00:00", "e", 1, 3), (6, "2024-03-04 12:00:00", None, 2, None)])

    def counts(first, second, third):
        return {"news_1": first, "news_2": second, "news_1_3": third}
    day = dt.date
    want = {"World": (3, counts(1, 1, 1), 1, counts(0, 0, 1), 1, day(2024, 3, 4), 2, 1, 0, 0, 0, 0, 0),
            "Sport": (1, counts(0, 0, 0), 1, counts(0, 0, 0), 1, day(2024, 3, 5), 0, 1, 0, 0, 0, 0, 0),
            "Film": (1, counts(1, 0, 0), 1, counts(1, 0, 0), 1, day(2024, 3, 10), 0, 0, 0, 0, 0, 0, 1),
            None: (1, counts(0, 1, 0), 0, counts(0, 0, 0), 1, None, *[None] * 7)}
    as_of = "2024-03-06 00:00:00"
    got = report.category_summary(news, categories, groups, sources, as_of)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    # The same report from counts stored before the categories got their groups.
    recent = news.where(F.col("item_date") > F.lit("2024-03-05 00:00:00").cast("timestamp_ntz"))
    cube = report.cube_of_counts(report.article_counts(news), recent, categories, groups)
    assert {r[0]: tuple(r)[1:] for r in report.summary_from_cube(cube, report.collect_source_keys(sources)).collect()} == want


def test_the_report_reads_the_articles_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    summary = report.category_summary(t.news, t.categories, t.category_groups, t.sources, AS_OF)
    summary.collect()
    plan = summary._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "item_date" in line]
    assert len(scans) == 1, plan
