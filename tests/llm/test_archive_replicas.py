"""Damage found in two replicas of captures against a plain comparison."""

import datetime as dt
import hashlib
from collections import Counter

import pytest

from feedmart.llm import fixity, queries
from feedmart.llm.common import table

from conftest import data_dir


def plain_damage(first, second):
    def intact(r):
        return None if r is None else r.body is not None and hashlib.sha256(r.body.encode()).hexdigest() == r.digest
    a, b = ({r.record_id: r for r in rows} for rows in (first, second))
    out = Counter()
    for i in a.keys() | b.keys():
        x, y = a.get(i), b.get(i)
        fields = tuple(c for c in fixity.CAPTURE if x[c] != y[c]) if x and y else None
        if fields != ():
            out[i, "changed" if fields else "only_a" if x else "only_b", fields, intact(x), intact(y)] += 1
    return out


def found(df):
    return Counter((r.record_id, r.status, r.fields and tuple(r.fields), r.a_intact, r.b_intact) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_damage_matches_a_plain_comparison(spark, scale):
    replicas = [table(spark, data_dir(scale), f"archive_{x}").collect() for x in "ab"]
    assert found(queries.archive_damage(spark, data_dir(scale))) == plain_damage(*replicas)


def test_damage_in_made_up_captures(spark):
    """Null against empty text, case, line ends, microseconds, repeated rows, far and negative record
    numbers, and a column that nobody compares."""
    def capture(i, url="http://x/", second=0, body="Text\n", digest=None):
        return i, url, dt.datetime(2024, 1, 1, 0, 0, 0, second), body, digest or hashlib.sha256((body or "").encode()).hexdigest(), "x"
    ids = [-5, 0, 63, 64, 1 << 22, (1 << 22) - 1, 1 << 50]
    first = [capture(i) for i in ids] + [capture(i) for i in range(100, 107)]
    second = [capture(i) for i in ids[2:]] + [capture(100, url=None), capture(101, second=1), capture(102, body="text\n"), capture(103, body="Text\r\n"),
                                              capture(104, body=None), capture(105, digest="?"), capture(106), capture(7, body="")]
    schema = "record_id long, url string, captured_at timestamp_ntz, body string, digest string, hash string"
    a, b = (spark.createDataFrame(rows + rows[:3], schema) for rows in (first, second))
    want = plain_damage(a.collect(), b.collect())
    assert len(want) == 9 and found(fixity.differing_captures(a, b)) == want
    swapped = {"only_a": "only_b", "only_b": "only_a"}
    assert found(fixity.differing_captures(b, a)) == Counter((i, swapped.get(s, s), f, y, x) for i, s, f, x, y in want)
    assert fixity.differing_captures(a, a).isEmpty() and fixity.differing_captures(a.limit(0), b.limit(0)).isEmpty()
    assert fixity.differing_captures(a, b.limit(0)).count() == len(first)
