"""Toxicity scores of short, long and many texts, and the whole pipeline on a small folder."""

import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from feedmart.llm import toxicity

from conftest import data_dir


def made_up_texts(length: int, n: int = 1200):
    """Invented words; every fourth text holds one invented insult."""
    random = np.random.default_rng(length)
    words = ["".join(random.choice(list("abcdefghij"), 6)) for _ in range(3000)]
    texts = [list(random.choice(words, length)) for _ in range(n)]
    toxic = np.arange(n) % 4 == 0
    for text in (t for t, bad in zip(texts, toxic) if bad):
        text[random.integers(length)] = "zorkvile"
    return [" ".join(t) for t in texts], toxic


@pytest.mark.parametrize("length", [40, 1000])
def test_one_toxic_word_is_found_in_texts_of_any_length(length):
    texts, toxic = made_up_texts(length)
    network = toxicity.train(texts[:800], toxic[:800].astype(int))
    found = toxicity.Scorer(network).score(texts[800:]) >= 0.7
    assert (found == toxic[800:]).mean() > 0.97


def test_scores_do_not_depend_on_slices(monkeypatch):
    texts = [*made_up_texts(300, 20)[0], None, "", "--", "one"]
    scorer = toxicity.Scorer(toxicity.Network(7))
    whole = scorer.score(texts)
    monkeypatch.setattr(toxicity, "SLICE", 50)
    assert np.allclose(scorer.score(texts), whole, atol=1e-6)
    monkeypatch.setattr(toxicity, "CUT", 64)
    for text in texts:
        assert set((text or "").replace("--", "").split()) == {w for piece in toxicity.pieces(text) for w in piece}


def test_memory_depends_neither_on_the_number_nor_on_the_length_of_texts():
    scorer, text = toxicity.Scorer(toxicity.Network(7)), made_up_texts(300, 1)[0][0]

    def peak(texts):
        tracemalloc.start()
        scorer.score(texts)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used
    few = peak([text] * 1000)
    assert peak([text] * 5000) < 1.2 * few
    assert peak([f"{text} " * 5000]) < 1.5 * few


def test_toxic_documents_go_and_the_others_stay_unchanged(spark):
    texts, toxic = made_up_texts(40, 900)
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)] + [(-1, None, None, None), (-2, "", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(-1, None)], "doc_id long, toxic int")
    report = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    assert len(report) == len(rows) and report[-1].score == report[-2].score == 0
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for i, r in report.items())
    kept = toxicity.remove_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if not report[r[0]].predicted}
    assert np.mean([report[i].predicted == t for i, t in enumerate(toxic)]) > 0.97
    assert toxicity.remove_toxic(docs.limit(0), labels).count() == 0
    assert toxicity.remove_toxic(docs, labels.limit(0)).count() == len(rows)


def test_the_pipeline_runs_all_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left, before = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, folder).checkpoint()
        if name != "mixing":
            assert left.columns == docs.columns and left.select("doc_id").distinct().count() == left.count() <= before
            before = left.count()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert before and {r.doc_id for r in left.select("doc_id").collect()} <= ids
    assert corpus_pipeline.run(spark, folder).count() == left.count()
