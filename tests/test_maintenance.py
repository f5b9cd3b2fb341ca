"""Store maintenance: laws of dedup, the stored summary, ids and reruns."""

import os
import tempfile

from pyspark.sql import functions as F

from feedmart.operators import dedup, entries as en, report
from feedmart.plans import ingest
from feedmart.sources.tables import Tables, table_path, write_version

from compare import assert_same, rows_of

AS_OF = "2024-03-25 00:00:00"


def _folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_dedup_is_idempotent_and_removes_only_copies(spark):
    news = Tables(spark, _folder("odd")).news
    once = dedup.deduplicate_news(news)
    assert_same(rows_of(dedup.deduplicate_news(once)), rows_of(once))
    removed = news.join(once, "item_id", "left_anti")
    kept = once.select("item_url", "item_date", F.col("item_id").alias("kept_id"))
    unmatched = removed.join(kept, ["item_url", "item_date"], "left_anti")
    assert unmatched.count() == 0
    assert removed.where(F.col("item_url").isNull()).count() == 0
    overlap = dedup.source_overlap(news).agg(F.sum("copies")).first()[0]
    assert overlap == removed.count()


def test_empty_summary_can_be_written_again(spark):
    out = tempfile.mkdtemp(prefix="feedmart-empty-")
    empty = spark.createDataFrame([], "categ_name string")
    path = table_path(out, "categories_summary")
    assert [write_version(spark, empty, path) for _ in range(2)] == [1, 2]


def test_source_columns_are_distinct(spark):
    cols = report.source_columns(Tables(spark, _folder()).sources).collect()
    names = [c.column_name for c in cols]
    assert len(names) == len(set(names))
    assert all(set(n) <= set("abcdefghijklmnopqrstuvwxyz0123456789_") for n in names)


def test_assign_ids_laws(spark):
    t = Tables(spark, _folder("odd"))
    ids = en.assign_ids(t.feed_entries, t.news).collect()
    top = t.news.agg(F.max("item_id")).first()[0]
    ordered = sorted(ids, key=lambda r: (r.poll_id, r.source_url, r.pos))
    values = [r.item_id for r in ordered]
    assert all(v > top for v in values) and values == sorted(values) and len(set(values)) == len(values)
    again = {(r.poll_id, r.source_url, r.pos): r.item_id for r in en.assign_ids(t.feed_entries, t.news).collect()}
    assert again == {(r.poll_id, r.source_url, r.pos): r.item_id for r in ids}


def test_rerunning_a_batch_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="feedmart-ingest-")
    first = ingest.load_entries(spark, _folder("odd"), out).count()
    again = ingest.load_entries(spark, _folder("odd"), out).count()
    assert first == again > 0


def test_registration_rerun_adds_nothing(spark):
    from feedmart.plans import feeds
    out = tempfile.mkdtemp(prefix="feedmart-reg-")
    grown = feeds.register_configured_sources(spark, _folder(), out=out)
    store = tempfile.mkdtemp(prefix="feedmart-reg2-")
    t = Tables(spark, _folder())
    grown.write.parquet(table_path(store, "sources"))
    t.source_config.write.parquet(table_path(store, "source_config"))
    regrown = feeds.register_configured_sources(spark, store)
    assert_same(rows_of(regrown), rows_of(grown))


def test_duplicate_rank_splits_a_hot_group(spark):
    # Made-up rows: one URL and date shared by most rows, spread over many ranges.
    import datetime as dt
    from feedmart.schemas import NEWS
    day = dt.datetime(2024, 1, 1)
    rows = [(i, day, None, "hot", None, i % 3, None, None) for i in range(1, 3001)]
    rows += [(5000 + i, day, None, f"u{i % 7}", None, 1, None, None) for i in range(50)]
    rows += [(9000, day, None, None, None, 1, None, None), (9001, day, None, "", None, 1, None, None)]
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    news = spark.createDataFrame(rows, NEWS).repartition(8)
    got = {r.item_id: (r.dup_rank, r.group_size) for r in dedup.duplicate_rank(news).collect()}
    groups = {}
    for r in rows:
        if r[3] is not None:
            groups.setdefault(r[3], []).append(r[0])
    want = {9000: (None, None)}
    for ids in groups.values():
        for k, i in enumerate(sorted(ids), start=1):
            want[i] = (k, len(ids))
    assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "8")
