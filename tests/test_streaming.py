"""Streams fed in pieces, with restarts in between, end equal to the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq

from feedmart.operators import dedup, report
from feedmart.plans import ingest
from feedmart.sources.tables import Tables
from feedmart.streaming import jobs

from compare import assert_same, rows_of


def _folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _land(landing, name, table, k):
    """Write the k-th file of ``name`` into the landing folder."""
    os.makedirs(os.path.join(landing, f"{name}.parquet"), exist_ok=True)
    pq.write_table(table, os.path.join(landing, f"{name}.parquet", f"part-{k:03d}.parquet"))


def _pieces(name, parts, shuffle=True, sort_by=None):
    table = pq.read_table(os.path.join(_folder(), f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    if shuffle:
        import numpy as np
        order = np.random.default_rng(7).permutation(n)
        table = table.take(order)
    step = -(-n // parts)
    return [table.slice(i, step) for i in range(0, n, step)]


def _run_in_pieces(name, parts, run, **kw):
    landing = tempfile.mkdtemp(prefix="feedmart-landing-")
    out = tempfile.mkdtemp(prefix="feedmart-stream-")
    result = None
    for k, piece in enumerate(_pieces(name, parts, **kw)):
        _land(landing, name, piece, k)
        result = run(landing, out)
    rerun = run(landing, out)
    return result, rerun


def test_stream_daily_counts(spark):
    t = Tables(spark, _folder())
    result, rerun = _run_in_pieces("news", 3, lambda land, out: jobs.stream_daily_counts(spark, land, _folder(), out))
    want = rows_of(report.daily_counts(t.news, t.categories, t.category_groups))
    assert_same(rows_of(result), want)
    assert_same(rows_of(rerun), want)


def test_stream_source_marks(spark):
    result, rerun = _run_in_pieces("news", 3, lambda land, out: jobs.stream_source_marks(spark, land, out))
    want = rows_of(report.source_marks(Tables(spark, _folder()).news))
    assert_same(rows_of(result), want)
    assert_same(rows_of(rerun), want)


def test_stream_dedup(spark):
    result, rerun = _run_in_pieces("news", 4, lambda land, out: jobs.stream_dedup(spark, land, out))
    want = rows_of(dedup.deduplicate_news(Tables(spark, _folder()).news))
    assert_same(rows_of(result), want)
    assert_same(rows_of(rerun), want)


def test_stream_category_summary(spark):
    t = Tables(spark, _folder())
    as_of = "2024-03-25 00:00:00"
    result, rerun = _run_in_pieces(
        "news", 3, lambda land, out: jobs.stream_category_summary(spark, land, _folder(), as_of, out))
    want = rows_of(report.category_summary(t.news, t.categories, t.category_groups, t.sources, as_of))
    assert_same(rows_of(result), want)
    assert_same(rows_of(rerun), want)


def test_ingest_stream_equals_one_batch(spark):
    from feedmart.plans.streams import ingest_stream
    folder = _folder()
    landing = tempfile.mkdtemp(prefix="feedmart-landing-")
    out = tempfile.mkdtemp(prefix="feedmart-stream-")
    pieces = _pieces("feed_bodies", 3, shuffle=False, sort_by="poll_id")
    for k, piece in enumerate(pieces + [pieces[1].slice(0, 2)]):
        _land(landing, "feed_bodies", piece, k)
        streamed = ingest_stream(spark, folder, landing, out)
    batch = ingest.ingest_batch(spark, folder, tempfile.mkdtemp(prefix="feedmart-batch-"))
    cols = [c for c in batch.columns if c != "item_id"]
    assert_same(rows_of(streamed.select(*cols)), rows_of(batch.select(*cols)))
    ids = [r.item_id for r in streamed.collect()]
    assert len(ids) == len(set(ids))


def test_stream_rolling_24h_counts(spark):
    t = Tables(spark, _folder())
    first, last = "2024-01-01 01:00:00", "2024-03-25 00:00:00"
    result, rerun = _run_in_pieces(
        "news", 3, lambda land, out: jobs.stream_rolling_24h_counts(spark, land, _folder(), first, last, out))
    want = rows_of(report.rolling_24h_counts(t.news, t.categories, t.category_groups, first, last))
    assert_same(rows_of(result), want)
    assert_same(rows_of(rerun), want)
