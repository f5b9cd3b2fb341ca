"""Main text, spelling variants and whitening against plain versions on small made-up rows."""

import random
import re
import zlib
from collections import Counter, defaultdict
from html import unescape
from itertools import product

import numpy as np
import pytest

from feedmart.llm import main_text, spelling, whitening
from feedmart.llm.queries import page_texts, spelling_variants, whitened_embeddings

from conftest import data_dir

PAGE = "page_id long, url string, html string"

# A made-up page with no article element: classes and the look of the text have to tell.
UNMARKED = """<html><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies so that this site works well for all of our readers. Accept them.</div>
<div class="layout"><div class="column"><h2>A title of things</h2>
<p>The first paragraph is long enough to count, and it ends well. It has two sentences.</p><p>Short.</p>
<p>Another long paragraph with <a href=x>one li<b>n</b>k</a> in the&nbsp;middle &amp; an end.</p></div>
<div class="sidebar"><ul><li><a>One</a><li><a>Two</a></ul></div></div>
<section id="comments"><article><p>I disagree with this, strongly, and say so at length here. Bye.</p></article></section>
<div>Copyright <a>terms</a></div></body></html>"""


def cheapest_cuts(costs, ties):
    """Every cheapest labelling, by trying all."""
    def price(keep):
        return (sum(max(c, 0) if not k else max(-c, 0) for c, k in zip(costs, keep))
                + sum(s for a, b, s in ties if keep[a] != keep[b]))
    every = [(round(price(keep), 6), keep) for keep in product([False, True], repeat=len(costs))]
    return [keep for cost, keep in every if cost == min(every)[0]]


def test_blocks_are_kept_as_in_the_cheapest_cut():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 9)
        costs = [rng.choice([-3, -1, -0.5, 0, 0.5, 1, 2.25]) for _ in range(n)]
        ties = [(i - 1, i, rng.choice([0.25, 1, 3])) for i in range(1, n)]
        ties += [(a, b, 1.0) for a in range(n) for b in range(a + 2, n) if rng.random() < 0.3]
        assert tuple(main_text.keep_blocks(costs, ties)) in cheapest_cuts(costs, ties), (costs, ties)


def test_main_text_of_a_page_without_an_article(spark):
    pages = spark.createDataFrame([(1, "u", UNMARKED)], PAGE)
    assert main_text.extract_main_text(pages).first().text == (
        "A title of things The first paragraph is long enough to count, and it ends well. It has two sentences. Short. "
        "Another long paragraph with one link in the middle & an end.")


def test_main_text_of_odd_pages(spark):
    long = "<article>" + "<p>Ein Satz &uuml;ber nichts.</p>" * 20_000 + "</article>"
    rows = {None: "", "": "", "<![x": "", "<!--": "", "no markup": None, "<article>a<script>'</article>'</script>b<br>c &lt;p&gt": "ab c <p>",
            "<article><p>One<nav><a>Menu</a></nav><p>Two<form>Mail</form>": "One Two",
            "<main><div class='ad'>Buy</div><h1>T</h1></main><footer>F": "T",
            "<div>" * 5_000 + "<main>deep": "deep", long: " ".join(["Ein Satz über nichts."] * 20_000)}
    pages = spark.createDataFrame([(i, "old", html) for i, html in enumerate(rows)], "page_id long, text string, html string")
    got = main_text.extract_main_text(pages)
    assert got.columns == ["page_id", "text", "html"]
    for row in got.collect():
        assert rows[row.html] is None or row.text == rows[row.html], (row.html or "")[:60]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_page_texts_are_the_articles(spark):
    """The given pages name their article, which makes the expected text plain."""
    for row in page_texts(spark, data_dir("sf0.001")).join(
            spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").select("page_id", "html"), "page_id").collect():
        article = re.search("<article>(.*?)</article>", row.html or "", re.S)
        plain = re.sub("<[^>]+>", " ", re.sub("</?b>", "", article[1])) if article else ""
        assert row.text == " ".join(unescape(plain).split()) and row.n_chars == len(row.text)


def plain_variants(docs):
    counts, lower = Counter(), str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near, alike = defaultdict(set), defaultdict(set)
    for w in n:
        for i in range(len(w)):
            alike[w[:i], w[i + 1:]].add(w)
            if (shorter := w[:i] + w[i + 1:]) in n:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in alike.values():
        for w in group:
            near[w] |= group - {w}
    best = {w: min(near[w], key=lambda u: (-n[u], u), default=w) for w in n}
    form = {w: b if n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spelling_variants_match_a_plain_version(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
    got = [tuple(r) for r in spelling_variants(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants([tuple(r) for r in docs.collect()])


def test_spelling_variants_of_made_up_words(spark):
    words = "aaaaa aaaaaa aaaaba baaaaa abaaaa ÿaaaaa aaaaa× aaaab aaaa aab".split()
    text = " ".join(f"{w} " * (3 + 4 * i) for i, w in enumerate(words))
    docs = [(1, text), (2, None), (3, ""), (4, "aaaaa " * 50_000), (4, "AAAAA12aaaabÄ")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 word", "2 n")
    got = {tuple(r) for r in spelling.spelling_variants(spelling.word_counts(frame, 97)).collect()}
    assert got == plain_variants(docs)
    assert spelling.spelling_variants(spelling.word_counts(frame.limit(0))).count() == 0


def plain_whitening(rows):
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    return {(i, k + 1): (n, int(((n * v - sums) ** 2).sum()), abs((v - sums / n) @ vectors[:, c] / values[c] ** 0.5),
                         values[c] / values.sum()) for i, v in x.items() for k, c in enumerate(order) if values[c] > 1e-6}


VECTOR = "vec_id long, embedding array<float>"


def assert_whitened(frame, expected):
    got = frame.collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted(expected)
    for r in got:
        n, deviation, whitened, explained = expected[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(whitened, abs=1e-6) and r.explained == pytest.approx(explained, rel=1e-4)
        assert r.identity_error < 1e-4


def test_whitening_matches_an_eigendecomposition(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert_whitened(whitened_embeddings(spark, data_dir("sf0.001")), plain_whitening([tuple(r) for r in rows]))


def test_whitening_of_dependent_repeated_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-9, 9, (200, 3)) * [1, 5, 20]
    rows = [(i, [float(c) for c in (*v, v[0] + v[1], 7)]) for i, v in enumerate(a)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    unusable = [(-1, None), (-2, [1.0, None, 0.0, 0.0, 0.0]), (-3, [float("nan")] * 5), (-4, [float("inf")] * 5), (-5, [1.0]), (-6, [])]
    expected = plain_whitening(rows)
    assert len(expected) == 3 * len(rows)
    frame = spark.createDataFrame(rows + unusable, VECTOR).selectExpr("*", "'made up' x", "0 n")
    assert_whitened(whitening.whitening_report(frame), expected)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], VECTOR)
    assert whitening.whitening_report(same).count() == whitening.whitening_report(same.limit(0)).count() == 0
