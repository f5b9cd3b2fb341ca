"""Reading and writing store tables.

A store is a folder holding one Parquet table per name, ``<folder>/<name>.parquet``.
Tables a job writes never overwrite anything: a replaced table (the summary) is written
as a new ``version=<n>`` partition, of which readers take the newest finished one.  A store
that grows is kept by :mod:`feedmart.sources.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types; absent columns NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a store folder with its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.ALL_TABLES.get(name)
    return conform(df, schema) if schema is not None else df


class Tables:
    """Lazy access to the tables of one store folder: ``Tables(spark, folder).news``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The version folders of a replaced table, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("version=")]
    return {int(p.getName().split("=")[1]): bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))) for p in found}


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest finished version; None without any."""
    return max((v for v, finished in _versions(spark, path).items() if finished), default=None)


def next_version(spark: SparkSession, path: str) -> int:
    return max(_versions(spark, path), default=0) + 1


def write_version(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of a replaced table; returns its number."""
    version = next_version(spark, path)
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")
    return version


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a replaced table, with its own column order."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(path)
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")
