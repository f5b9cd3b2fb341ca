"""The corpus jobs: each applies one operator, with its production settings, to the whole
tables of a folder.  The operators themselves are in the other modules of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import (decontamination, fixity, line_dedup, main_text, mixing, quality_rules, repeat_index, secrets, shingle_join,
                          spelling, toxicity, url_filter, whitening)
from feedmart.llm.common import table
from feedmart.session import store_root

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
#: Parts of host names that mark a host as unwanted.
UNWANTED_HOSTS = ["ads", "adult", "bets", "casino", "pills", "spam"]
SOURCE_WEIGHTS = [5, 2, 1]


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that many sources share."""
    docs = table(spark, folder, "documents")
    return line_dedup.remove_boilerplate(docs).select("doc_id", "source", "text", "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = table(spark, folder, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.suspect_hosts(pages, UNWANTED_HOSTS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix at 150% of the corpus takes from each document."""
    return mixing.mix_report(table(spark, folder, "documents"), SOURCE_WEIGHTS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document.  The ledger in the store folder remembers every text that
    was ever scanned, so a run scans only texts that no run has seen."""
    docs = table(spark, folder, "documents")
    return secrets.secret_report(docs, secrets.update_ledger(docs, f"{store_root(spark)}/secret-ledger"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality_rules.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leak_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 90% equal three-word shingles."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"), shingle_join.Likeness(3, 90, 100))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without text that an earlier one has."""
    return repeat_index.remove_repeats(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their commoner spellings.  One run of letters in 97 first
    loses a letter, so that the corpus holds misspellings whose origin is known."""
    return spelling.spelling_variants(spelling.word_counts(table(spark, folder, "documents"), slip_one_in=97))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which all of them vary most."""
    return whitening.whitening_report(table(spark, folder, "embeddings"), most=4)


def archive_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Records on which the two stored replicas of the web archive differ, and which copy is intact."""
    return fixity.differing_captures(table(spark, folder, "archive_a"), table(spark, folder, "archive_b"))
