"""Spelling variants of words, found through permuterm rotations.

A word with a terminator is written in all its rotations.  The rotation that ends in a letter
has everything but that letter as its prefix, so words that differ in one replaced letter share
a prefix, and a word with one letter inserted has the other word's whole rotation as its
prefix.  Spark sorts the rotations by prefix and scans the groups.  A prefix leaves one letter
open, so no group is larger than the alphabet, however common a word is; each word of a group
needs only the group's size and its two commonest words, never all pairs.

A letter inserted into a run of equal letters gives the same word at every place of the run;
only its first place counts.

Defined results for odd input: null texts hold no words; of equally common variants the first in
code-point order is taken; a table without words gives no rows; other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import materialised

END = "\x00"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def with_slips(doc_id: Column, run: Column, one_in: int) -> Column:
    """``run`` with one letter left out in about one of ``one_in`` cases, chosen by a checksum
    of document and run, so that the corpus holds known misspellings."""
    h = F.coalesce(F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run)), F.lit(1))
    at = (h % F.length(run)).cast("int")
    return F.when(h % one_in == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def word_counts(docs: DataFrame, slip_one_in: int | None = None, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word and n: how often each run of Latin letters, A to Z lower-cased, occurs in all texts."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"))
    word = with_slips(F.col("doc_id"), F.col("run"), slip_one_in) if slip_one_in else F.col("run")
    return (runs.select(word.alias("word")).filter(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """prefix, word, n and role of every rotation.  ``role`` says what the prefix leaves out:
    0 nothing, 1 a letter unlike the one before it, 2 a letter that repeats the one before it."""
    size = F.length("word")

    def turned(i: Column, skipped: int) -> Column:
        return F.concat(F.substring(F.col("word"), i + 1 + skipped, size), F.lit(END), F.substring(F.col("word"), F.lit(1), i))

    def letter(i: Column) -> Column:
        return F.substring(F.col("word"), i + 1, F.lit(1))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, 0).alias("prefix"), F.lit(0).alias("role")))
    open_ = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        turned(i, 1).alias("prefix"), F.when((i > 0) & (letter(i) == letter(i - 1)), 2).otherwise(1).alias("role")))
    return words.select("word", "n", F.inline(F.concat(whole, open_)))


def neighbours(words: DataFrame) -> DataFrame:
    """word, n_near (words that differ by one inserted, deleted or replaced letter) and ``best``
    (n and word of the commonest of them), for each word of ``words`` (word, n) that has any."""
    member = F.struct((-F.col("n")).alias("less"), "word")
    group = (rotations(words).groupBy("prefix").agg(
        F.collect_list(F.when(F.col("role") > 0, F.struct(member.alias("m"), "role"))).alias("open"),
        F.max(F.when(F.col("role") == 0, member)).alias("whole"))
        .filter(F.size("open") + F.col("whole").isNotNull().cast("int") > 1))

    def two_best(members: Column) -> Column:
        return F.slice(F.array_sort(members), 1, 2)

    group = group.select("open", "whole", two_best(F.transform("open", lambda o: o["m"])).alias("top"),
                         F.filter("open", lambda o: o["role"] == 1).alias("first"))
    near_open = F.transform("open", lambda o: F.struct(
        o["m"]["word"].alias("word"),
        (F.size("open") - 1 + F.when(F.col("whole").isNotNull() & (o["role"] == 1), 1).otherwise(0)).alias("near"),
        F.array_min(F.filter(F.array(
            F.when(o["m"] == F.get("top", F.lit(0)), F.get("top", F.lit(1))).otherwise(F.get("top", F.lit(0))),
            F.when(o["role"] == 1, F.col("whole"))), lambda m: m.isNotNull())).alias("best")))
    near_whole = F.when(F.col("whole").isNotNull(), F.array(F.struct(
        F.col("whole.word").alias("word"), F.size("first").alias("near"),
        F.array_min(F.transform("first", lambda o: o["m"])).alias("best"))))
    found = group.select(F.inline(F.concat(near_open, F.coalesce(near_whole, F.filter(near_open, lambda m: F.lit(False))))))
    return (found.filter(F.col("near") > 0).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best")))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form or null) with ``root``, the end of the chain of forms that starts at
    the word.  Every round doubles the steps taken; a form is at least twice as common as its
    word, so chains are short and without circles."""
    steps = materialised(forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialised(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``words`` (word, n).  The form is
    the commonest near word if it is at least ``times`` as common; null otherwise."""
    words = materialised(words)
    best = F.col("best.n") >= times * F.col("n")
    forms = materialised(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(best, F.col("best.word")).alias("form"), F.when(best, F.col("best.n")).alias("form_n")))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
