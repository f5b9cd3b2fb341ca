"""Broadcasts are hinted by the size of the values, not by the number of rows."""

from feedmart.operators.common import small_side


def hinted(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString() or "UnresolvedHint" in df._jdf.logicalPlan().toString()


def test_a_few_long_rows_are_not_broadcast(spark):
    short = spark.createDataFrame([(i, "a", [1, 2], None) for i in range(50)], "id long, text string, list array<int>, none string")
    long = spark.createDataFrame([(1, "é" * 5000, None, None)], short.schema)
    assert hinted(small_side(short, 10_000)) and not hinted(small_side(long, 10_000))
    assert hinted(small_side(short.limit(0))) and small_side(short).count() == 50
