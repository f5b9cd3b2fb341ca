"""Shared plan helpers: size-checked broadcast and distributed sequence numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest size, in bytes of its values, that a side may have to be broadcast by an explicit hint.
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder."""
    from feedmart.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def value_bytes(df: DataFrame) -> Column:
    """The size of a row's values: texts by their length, nested values by their printed form."""
    def size(field) -> Column:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.octet_length(df[field.name])
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.octet_length(df[field.name].cast("string"))
        return F.lit(8)
    return sum((F.coalesce(size(f), F.lit(0)) for f in df.schema.fields), F.lit(8).cast("long"))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise a derived join side (an aggregate such as per-source marks or
    the ids of removed copies), measure it, and hint a broadcast only when its values
    fit in ``max_bytes``; a bigger side is left to a shuffle join.

    The side is checkpointed first, so it is computed once and measuring it costs
    one pass over its stored rows.  Stored dimension tables need no such step: the planner
    broadcasts them by their file-size statistics and shuffles beyond its
    threshold."""
    materialised = stored(df)
    size = materialised.agg(F.sum(value_bytes(materialised))).first()[0] or 0
    return F.broadcast(materialised) if size <= max_bytes else materialised


def running_offsets(df: DataFrame, order: list[str], weight: str | Column | None = None,
                    name: str = "offset") -> DataFrame:
    """Add ``name``: the sum of ``weight`` (1 per row when omitted) over all rows that
    come before each row in ``order``, which must be a unique key.

    Distributed prefix sum: the rows are range-partitioned by ``order``, each range
    is numbered locally, and only the per-range totals (one row per partition) go
    through a single window.  The ranged rows are stored once, because a range
    partitioning computed twice may cut the ranges at other places.
    """
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    ranged = stored(df.withColumn("_w", w.cast("long"))
                    .repartitionByRange(*order)
                    .withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
    part_start = totals.withColumn(
        "_part_start",
        F.coalesce(F.sum("_part_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    return (numbered.join(F.broadcast(part_start.select("_part", "_part_start")), "_part")
            .withColumn(name, F.col("_part_start") + F.col("_local"))
            .drop("_w", "_part", "_part_start", "_local"))


def sequence_ids(df: DataFrame, order: list[str], start: Column | int, name: str) -> DataFrame:
    """Dense ids ``start``, ``start``+1, ... in ``order`` (a unique key)."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (running_offsets(df, order, name="_seq")
            .withColumn(name, (start_col + F.col("_seq")).cast("long")).drop("_seq"))
