"""Loading feed entries: the parallel plan equals applying runs one at a time."""

import datetime as dt
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from feedmart.sources.tables import Tables

from brute import parse_date


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_parse_date_examples(spark):
    from feedmart.functions.dates import parse_published
    texts = ["Wed, 10 Jan 2024 01:30:00 +0300", "Wed, 3 Jan 2024 01:30:00 GMT", "10 Jul 2024 01:30:00 EST",
             "10 Jan 2024 01:30 +0000", "10 Jan 24 01:30:00 +0000", "2024-01-10T01:30:00+03:00",
             "10 Jan 24 01:30 EST", "  wed, 10 JAN 2024 01:30:00 pdt \n", "junk", "", None,
             "32 Foo 2024 25:61:00", "30 Feb 2024 01:00 +0000", "10 Jan 2024 24:00 +0000",
             "2024-01-10T01:30:00", "10 Jan 2024 01:30 XYZ"]
    df = spark.createDataFrame([(x,) for x in texts], "published string")
    got = [r.d for r in df.select(parse_published(F.col("published")).alias("d")).collect()]
    assert got == [parse_date(x) for x in texts]
    assert got[:7] == [dt.datetime(2024, 1, 9, 22, 30), dt.datetime(2024, 1, 3, 1, 30),
                       dt.datetime(2024, 7, 10, 6, 30), dt.datetime(2024, 1, 10, 1, 30),
                       dt.datetime(2024, 1, 10, 1, 30), dt.datetime(2024, 1, 9, 22, 30),
                       dt.datetime(2024, 1, 10, 6, 30)]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_parse_matches_plain_python_on_landed_texts(spark, scale):
    from feedmart.functions.dates import parse_published
    fe = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).feed_entries
    rows = fe.select("published", parse_published(F.col("published")).alias("d")).distinct().collect()
    assert all(r.d == parse_date(r.published) for r in rows)


HOURS = [f"10 Jan 2024 {h:02d}:00 +0000" for h in range(0, 24, 3)] + ["junk", None]
entry_strategy = st.tuples(st.sampled_from(["l1", "l2", "l3", "l4", None]), st.sampled_from(HOURS),
                           st.sampled_from(["A", "B", "", None]))
run_strategy = st.lists(entry_strategy, min_size=0, max_size=6)


def test_numbering_is_dense_when_written(spark, tmp_path):
    from feedmart.operators.common import sequence_ids
    names = spark.range(0, 1_000_000, 1, 16).selectExpr("md5(cast(id as string)) as name", "id as extra")
    sequence_ids(names, ["name"], 1, "number").write.parquet(str(tmp_path / "numbered"))
    low, high, distinct = spark.read.parquet(str(tmp_path / "numbered")).selectExpr(
        "min(number)", "max(number)", "count(distinct number)").first()
    assert (low, high, distinct) == (1, 1_000_000, 1_000_000)


def test_repeats_of_stored_articles_are_dropped_without_sending_links_to_every_task(spark):
    """Made-up entries: one stored already, one twice, two without a link."""
    at = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([(1, "stored", at), (2, "new", at), (3, "new", at), (4, None, at), (5, None, at)],
                                    "pos int, link string, item_date timestamp_ntz")
    taken = spark.createDataFrame([("stored", at)], "link string, item_date timestamp_ntz")
    from feedmart.operators.dedup import keep_first
    kept = keep_first(entries, ["pos"], taken)
    assert sorted(r.pos for r in kept.collect()) == [2, 4, 5]
    assert "strategy=broadcast" not in kept._jdf.queryExecution().optimizedPlan().toString()
