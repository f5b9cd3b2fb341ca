"""Sources registered twice: their articles, counts, marks and the stored summary after a merge."""

import datetime as dt

import pytest

from feedmart.operators import labels
from feedmart.schemas import SOURCES

AS_OF = "2024-03-25 00:00:00"


def plain_merge(news, sources):
    """Articles and sources after the merge, as lists of rows."""
    kept, moves = {}, {}
    for s in sorted(sources, key=lambda s: s.source_id):
        if s.source_url is not None:
            moves[s.source_id] = kept.setdefault(s.source_url.lower().rstrip("/"), s.source_id)
    return ([tuple(moves.get(v, v) if c == "source_id" else v for c, v in r.asDict().items()) for r in news],
            [tuple(s) for s in sources if moves.get(s.source_id, s.source_id) == s.source_id])


def test_spellings_of_one_url(spark):
    urls = ["http://A/x//", "http://a/X", None, None, "http://a/x/\n", "http://a/x", "", "//"]
    sources = spark.createDataFrame([(i, u, "n") for i, u in enumerate(urls)], SOURCES)
    assert {tuple(r) for r in labels.retired_sources(sources).collect()} == {(1, 0), (5, 0), (7, 6)}
