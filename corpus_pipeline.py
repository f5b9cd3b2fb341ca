"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that it consults, and
returns a DataFrame.  Every stage's result is written as Parquet and read again by the next one,
so a stage can be repeated on its own and no plan grows over the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm import decontamination, line_dedup, mixing, shingle_join, toxicity
from feedmart.llm.common import table
from feedmart.llm.queries import SOURCE_WEIGHTS
from feedmart.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored toxic go."""
    return toxicity.remove_toxic(docs, table(spark, folder, "labels"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that many sources share go; the documents stay."""
    return line_dedup.cut_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group stays: five-word shingles, similarity 0.8 or more."""
    return shingle_join.keep_one(docs, shingle_join.Likeness(5, 80, 100))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold benchmark items go."""
    return decontamination.remove_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source is taken up to its target, whole documents at a time."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, where = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{where}/{name}")
        docs = spark.read.parquet(f"{where}/{name}")
    return docs
