"""Versions, trending words, outages and the account of a load against plain-Python versions."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedmart.operators import history
from feedmart.plans import feeds, ingest, reports
from feedmart.schemas import NEWS
from feedmart.sources.tables import Tables

from brute import parse_date, parse_document
from compare import assert_same
from conftest import data_dir

SCALES = ["sf0.001", "odd"]


def kept(news):
    """The articles without copies: of one link and date, the lowest id."""
    first = {}
    for r in sorted(news, key=lambda r: r.item_id):
        first.setdefault((r.item_url, r.item_date) if r.item_url is not None else r.item_id, r)
    return list(first.values())


def plain_versions(news):
    rows, by_link = Counter(), defaultdict(list)
    for r in kept(news):
        if r.item_url:
            by_link[r.item_url].append(r)
    for url, versions in by_link.items():
        versions.sort(key=lambda r: r.item_date)
        for k, r in enumerate(versions):
            before = versions[k - 1] if k else None
            rows[r.item_id, url, k + 1, r.item_date, versions[k + 1].item_date if k + 1 < len(versions) else None,
                 before and before.item_title != r.item_title, before and before.item_description != r.item_description] += 1
    return rows


def plain_words(title, all_of_them=False):
    marked = [(c, unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd") for c in (title or "").replace("&amp;", "&")]
    found = ["".join(c for c, _ in run).lower() for word, run in groupby(marked, key=lambda m: m[1]) if word]
    return found if all_of_them else set(found)


def plain_trends(news):
    articles, words = Counter(), defaultdict(Counter)
    for r in kept(news):
        articles[r.item_date.date()] += 1
        words[r.item_date.date()].update(plain_words(r.item_title))
    out = Counter()
    for day in articles:
        week = [day - dt.timedelta(k) for k in range(1, 8)]
        before = sum(articles[d] for d in week)
        past = Counter()
        for d in week:
            past.update(words.get(d, {}))
        rises = [(Fraction(past[w], before) - Fraction(n, articles[day]), w, n) for w, n in words[day].items()] if before else []
        for rank, (rise, word, n) in enumerate(sorted(r for r in rises if r[0] < 0)[:10], start=1):
            out[day, rank, word, n, past[word]] += 1
    return out


def tuples(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_versions_and_trends_match_plain_versions(spark, scale):
    folder = data_dir(scale)
    news = Tables(spark, folder).news.collect()
    assert_same(tuples(reports.article_versions(spark, folder)), plain_versions(news))
    assert_same(tuples(reports.trending_words(spark, folder)), plain_trends(news))


def test_trends_of_made_up_headlines(spark):
    start = dt.datetime(2024, 1, 1, 12)
    titles = [(0, "Tea & cake"), (1, "ТЕА Tea&amp;cake tea"), (1, None), (7, "Café 9 b a 10_c"), (8, "tea"), (30, "Alone"), (31, "alone x")]
    rows = [(i, start + dt.timedelta(d), t, f"u{i}", None, 1, None, None) for i, (d, t) in enumerate(titles)]
    news = spark.createDataFrame(rows, NEWS)
    assert_same(tuples(history.trending_words(news)), plain_trends(news.collect()))
    copies = news.withColumn("item_id", F.col("item_id") + 100)
    assert_same(tuples(history.trending_words(news.unionByName(copies))), plain_trends(news.collect()))
    assert history.trending_words(news.limit(0)).isEmpty() and history.article_versions(news.limit(0)).isEmpty()


def fetches(spark, folder):
    """(poll, url) to (status, entries); the first landing counts."""
    found, t = {}, Tables(spark, folder)
    for r in t.feed_bodies.collect() + t.late_bodies.collect():
        if (r.poll_id, r.source_url) not in found:
            found[r.poll_id, r.source_url] = parse_document(r.body, r.error)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_outages_match_a_plain_scan(spark, scale):
    want = Counter()
    runs = sorted((url, poll, status in ("rss", "atom")) for (poll, url), (status, _) in fetches(spark, data_dir(scale)).items())
    for (url, good), run in groupby(runs, key=lambda r: (r[0], r[2])):
        polls = [r[1] for r in run]
        if not good:
            want[url, polls[0], polls[-1], len(polls)] += 1
    assert_same(tuples(feeds.feed_outages(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_the_account_of_a_load_matches_a_sequential_one(spark, scale):
    folder, t = data_dir(scale), Tables(spark, data_dir(scale))
    ids, marks, seen, want = {}, {}, set(), Counter()
    for s in t.sources.collect():
        ids[s.source_url] = max(s.source_id, ids.get(s.source_url, 0))
    for n in t.news.collect():
        marks[n.source_id] = max(n.item_date, marks.get(n.source_id, n.item_date))
        seen.add((n.item_url, n.item_date))
    for (poll, url), (status, entries) in sorted(fetches(spark, folder).items()):
        source, tally = ids.setdefault(url, max(ids.values()) + 1), Counter()
        mark = before = marks.get(source)
        old = False
        for e in entries:
            date = parse_date(e["published"])
            old = old or bool(date and before and date < before)
            kind = "rejected" if date is None else "old" if old else "copy" if e["link"] is not None and (e["link"], date) in seen else "added"
            tally[kind] += 1
            if kind == "added":
                seen.add((e["link"], date))
                mark = max(date, mark or date)
        if mark:
            marks[source] = mark
        outcome = "loaded" if status in ("rss", "atom") else status
        want[poll, url, outcome, before, len(entries), tally["rejected"], tally["old"], tally["copy"], tally["added"]] += 1
    assert_same(tuples(ingest.load_report(spark, folder)), want)
