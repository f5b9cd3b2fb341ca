"""Corpus operators against plain Python versions on rows drawn at random.

All texts, hosts and rules are made up for these tests."""

import random
import re
from collections import Counter

import pytest

from feedmart.llm import decontamination, mixing, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string, blob string"


def tile_plainly(doc, item, least):
    """Mark the longest runs that neither side has marked yet, by diagonal and place, until all are short."""
    in_doc, in_item, tiles = [False] * len(doc), [False] * len(item), []
    while True:
        runs = []
        for a in range(len(doc)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n]
                       and not in_doc[a + n] and not in_item[b + n]):
                    n += 1
                runs.append((n, a, b))
        longest = max(runs, default=(0,))[0]
        if longest < least:
            return tiles
        for n, a, b in sorted((r for r in runs if r[0] == longest), key=lambda r: (r[1] - r[2], r[1])):
            if not any(in_doc[a:a + n]) and not any(in_item[b:b + n]):
                in_doc[a:a + n] = in_item[b:b + n] = [True] * n
                tiles.append((a, n))


def test_tiles_match_a_search_for_every_run():
    draw = random.Random(5)
    for _ in range(60):
        item = [draw.choice("abc") for _ in range(draw.randint(5, 30))]
        doc = [draw.choice("abcd") for _ in range(30)] + item[len(item) // 2:] + ["d"] + item[:len(item) // 2]
        tiles = tile_plainly(doc, item, 4)
        got = decontamination.ItemBlock([(1, " ".join(item))], 4).leaks(" ".join(doc).upper(), 0.0)
        expected = [(1, sum(n for _, n in tiles) / len(item), len(tiles), min(a for a, _ in tiles))] if tiles else []
        assert got == expected


@pytest.fixture(scope="module")
def docs(spark):
    """Few different words, so that windows and lines recur; a long text, null and blank ones, a repeated row."""
    draw = random.Random(7)
    texts = ["".join(draw.choice(["a", "b#", "é<", "c"]) + draw.choice([" ", " ", "\n", "\t", "\n\n"]) for _ in range(draw.randint(0, 60)))
             for _ in range(80)]
    texts += [None, "", " \n ", "one two three four five six seven eight " * 4000, "𝄞 x\u00a0y\u2003z"]
    data = [(i, t, draw.choice(["b", "a", "B", "é", None]), "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(data + data[:1] + [(500, "w " * 9, "tiny", None, None)], DOCS)


def test_text_statistics_match_plain_counts(spark, docs):
    def count(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, repeated = Counter(windows), set()
        for i, w in enumerate(windows):
            if often[w] > 1:
                repeated.update(range(i, i + 8))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)

    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 80, 3)], "doc_id long, quality int")
    got = quality_rules.quality_report(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, *count(r.text)) for r in docs.collect())


def test_targets_match_a_sequential_division(docs):
    weights, sizes = [5, 2, 1], Counter()
    data = docs.collect()
    for r in data:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else share[s] for s in full or open_}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full if full else set()
    got = Counter((r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in mixing.mix_report(docs, weights).collect())
    assert got == Counter((r.doc_id, len(WORD.findall(r.text or "")), sizes[r.source], round(target[r.source], 3)) for r in data)


def test_url_rules_match_a_plain_search(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    draw = random.Random(11)
    urls = [draw.choice(["http://", "HTTPS://", "", "x://y://"]) + draw.choice(["example.org", "A.Example.ORG", "badexample.org", "org", "b.com", "com", ""])
            + draw.choice(["/es/", "/es", "/en/12", "/fr/a", "/de/?q=/fr/", "", "?/es/", "#x", "/"]) for _ in range(400)] + [None, "", "://"]

    def judge(url):
        after = re.search("://(.*)", url or "", re.S)
        host, path = re.match(r"([^/?#]*)([^?#]*)", after[1]).groups() if after else ("", "")
        host = host.lower()
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, rules.get(rule, "allow")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    nothing = spark.createDataFrame([], "host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, nothing).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert url_filter.filter_urls(pages.limit(0), rules, nothing).count() == 0
