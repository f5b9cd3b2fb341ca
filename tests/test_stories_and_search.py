"""Stories, word search, unusual days and gaps between polls against plain-Python versions."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from feedmart.operators import history, search, stories
from feedmart.plans import feeds, reports
from feedmart.schemas import NEWS
from feedmart.sources.tables import Tables

from compare import assert_same
from conftest import data_dir
from test_history import fetches, kept, plain_words, tuples

SCALES = ["sf0.001", "odd"]


def plain_stories(news):
    parent = {r.item_id: r.item_id for r in news}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i
    first = {}
    for r in news:
        headline = (r.item_title or "").strip(" \t\r\n")
        for key in [("url", r.item_url)] * bool(r.item_url) + [(r.item_date, headline)] * bool(headline):
            a, b = sorted((root(r.item_id), root(first.setdefault(key, r.item_id))))
            parent[b] = a
    rows, sources = Counter(root(r.item_id) for r in news), defaultdict(set)
    for r in news:
        sources[root(r.item_id)].add(r.source_id)
    return Counter((r.item_id, root(r.item_id), rows[root(r.item_id)], len(sources[root(r.item_id)])) for r in news)


@pytest.mark.parametrize("scale", SCALES)
def test_stories_match_a_plain_version(spark, scale):
    assert_same(tuples(reports.story_groups(spark, data_dir(scale))), plain_stories(Tables(spark, data_dir(scale)).news.collect()))


def test_a_long_chain_is_one_story(spark):
    """Made-up rows: neighbours share a link or a headline in turn, with ids in mixed order."""
    at, n = dt.datetime(2024, 1, 1), 301
    ids = [i * 100 % n for i in range(n)]
    chain = [(ids[i], at, f" t{(i + 1) // 2}\n", f"u{i // 2}", None, i % 3, None, None) for i in range(n)]
    odd = [(1000, at, None, None, None, 1, None, None), (1001, at, " \t", "", None, 1, None, None), (1002, at, "", "", None, 1, None, None)]
    news = spark.createDataFrame(chain + odd, NEWS)
    want = Counter({(i, 0, n, 3): 1 for i in range(n)}) + Counter({(i, i, 1, 1): 1 for i in (1000, 1001, 1002)})
    assert_same(tuples(stories.story_groups(news)), want)
    assert stories.story_groups(news.limit(0)).isEmpty()


def plain_search(news, names):
    texts = {}
    for r in kept(news):
        found = []
        for text in (r.item_title, r.item_description):
            text = re.sub("<[^>]*>", " ", text or "").replace("&amp;", "&")
            found += plain_words(text, all_of_them=True)
        texts[r.item_id] = Counter(found)
    lengths = {i: sum(c.values()) for i, c in texts.items()}
    n, mean = len(texts), sum(lengths.values()) / len(texts)
    holders = defaultdict(list)
    for i, c in texts.items():
        for w in c:
            holders[w].append(i)
    out = {}
    for name in names:
        scores = defaultdict(float)
        for w in plain_words(name):
            d = len(holders[w])
            for i in holders[w]:
                f = texts[i][w]
                scores[i] += math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * lengths[i] / mean)
        best = sorted(scores, key=lambda i: (-round(scores[i], 8), i))[:10]
        out |= {(name, rank, i): scores[i] for rank, i in enumerate(best, start=1)}
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_searches_match_a_plain_version(spark, scale, tmp_path):
    t = Tables(spark, data_dir(scale))
    got = {(r.search, r["rank"], r.item_id): r.score for r in reports.search_news(spark, data_dir(scale), str(tmp_path)).collect()}
    want = plain_search(t.news.collect(), {r.categ_name for r in t.categories.collect()} - {None})
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    # The index stays for later searches; one without words finds nothing.
    some = next(k for k in got)[0]
    later = spark.createDataFrame([(some.upper(),), ("?!",), ("",)], "search string")
    assert ({(r["rank"], r.item_id) for r in reports.search_index(later, str(tmp_path)).collect()}
            == {(rank, i) for name, rank, i in got if name == some})


def plain_anomalies(news, first, last):
    counts, out = Counter((r.source_id, r.item_date.date()) for r in kept(news)), Counter()
    for source in {s for s, _ in counts}:
        for k in range((last - first).days + 1):
            day = first + dt.timedelta(k)
            n, past = counts[source, day], sum(counts[source, day - dt.timedelta(7 * w)] for w in range(1, 5))
            if abs(4 * n - past) > 12 if past < 4 else (4 * n - past) ** 2 > 36 * past:
                out[source, day, n, past / 4] += 1
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_unusual_days_match_a_plain_version(spark, scale):
    want = plain_anomalies(Tables(spark, data_dir(scale)).news.collect(), dt.date(2024, 1, 29), dt.date(2024, 3, 24))
    assert_same(tuples(reports.volume_anomalies(spark, data_dir(scale))), want)


def test_unusual_days_of_made_up_sources(spark):
    """Source 1 falls silent after 10 a week, source 2 stays just at the limit of 4 + 3 * 2, source 3
    passes it, source 4 has 3 and source 5 has 4 articles out of nothing."""
    day = dt.datetime(2024, 3, 1, 23, 59)
    plan = {1: (0, 10), 2: (10, 4), 3: (11, 4), 4: (3, 0), 5: (4, 0)}
    rows = [(source, day - dt.timedelta(7 * w)) for source, (now, past) in plan.items()
            for w in range(5) for _ in range(past if w else now)]
    news = spark.createDataFrame([(i, at, None, None, None, source, None, None) for i, (source, at) in enumerate(rows)], NEWS)
    got = tuples(history.volume_anomalies(news, "2024-03-01", "2024-03-01"))
    assert got == Counter({(1, day.date(), 0, 10.0): 1, (3, day.date(), 11, 4.0): 1, (5, day.date(), 4, 0.0): 1})
    assert history.volume_anomalies(news.limit(0), "2024-03-01", "2024-03-01").isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_gaps_match_a_plain_scan(spark, scale):
    want, last = Counter(), {}
    for (poll, url), (_, entries) in sorted(fetches(spark, data_dir(scale)).items()):
        if links := {e["link"] for e in entries} - {None, ""}:
            if url in last and not links & last[url][1]:
                want[url, last[url][0], poll, len(links)] += 1
            last[url] = poll, links
    assert_same(tuples(feeds.feed_gaps(spark, data_dir(scale))), want)


def test_postings_count_words_without_gathering_articles_by_word(spark):
    """Made-up texts, one of them twice; no shuffle is keyed by word."""
    texts = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, ["é"]), (4, ["a", "a"]), (4, ["a", "a"])], "item_id long, words array<string>")
    found = search.postings(texts)
    assert {tuple(r) for r in found.select("word", "item_id", "length", "count").collect()} == {
        ("a", 1, 3, 1), ("b", 1, 3, 2), ("é", 3, 1, 1), ("a", 4, 2, 4)}
    assert "hashpartitioning(word" not in found._jdf.queryExecution().executedPlan().toString()
