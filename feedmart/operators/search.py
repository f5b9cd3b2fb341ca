"""Full-text search over the articles: an index of words, and answers ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.common import small_side
from feedmart.operators.dedup import deduplicate_news
from feedmart.operators.history import WORD

#: BM25: how soon repeats of a word stop to count, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Decimal places that count when scores are compared; further ones hold rounding errors.
PLACES = 9
#: Words of articles per part of the index; a task sorts one part.
PART_WORDS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text in order, in lower case; an empty array for null."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(found, lambda w: F.lower(w)), F.array().cast("array<string>"))


def plain_text(html: Column) -> Column:
    """A text with its tags replaced by spaces and its ampersands written out."""
    return F.replace(F.regexp_replace(html, "<[^>]*>", " "), F.lit("&amp;"), F.lit("&"))


def article_words(news: DataFrame) -> DataFrame:
    """(item_id, words) of the title and description of every article that is no copy."""
    articles = deduplicate_news(news.select("item_id", "item_url", "item_date", "source_id", "item_title", "item_description"))
    return articles.select("item_id", F.concat(*[words(plain_text(F.col(c))) for c in ("item_title", "item_description")]).alias("words"))


def postings(texts: DataFrame) -> DataFrame:
    """One row per word and article: word, item_id, ``count`` there and the article's ``length`` in words.

    Words are counted within their row, where equal ones stand together once sorted, so that no task
    holds the words of many articles at once.  Rows that repeat an id and length count as one."""
    sized, key = texts.select("item_id", F.size("words").alias("length"), "words"), ["item_id", "length"]
    repeated = small_side(sized.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1).select(*key))
    together = sized.join(repeated, key, "left_semi").groupBy(*key).agg(F.flatten(F.collect_list("words")).alias("words"))
    ordered = (sized.join(repeated, key, "left_anti").unionByName(together).where(F.size("words") > 0)
               .select(*key, F.array_sort("words").alias("words")))
    new = lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))
    starts = ordered.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("words") - 1), new))
    counted = F.transform("starts", lambda start, k: F.struct(
        F.get("words", start).alias("word"), (F.coalesce(F.get("starts", k + 1), F.size("words")) - start).cast("long").alias("count")))
    return starts.select(*key, F.inline(counted)).select("word", *key, "count")


def search(queries: DataFrame, index: DataFrame, frequencies: DataFrame, articles: int, mean_length: float, top: int) -> DataFrame:
    """The ``top`` best articles for each text in ``queries`` (search): search, rank, item_id, score.

    ``index`` holds ``postings`` and ``frequencies`` the number of articles per word.  Only the
    searched words are sent to the index, so its rows stay where they are until they are scored."""
    wanted = queries.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    d, f = F.col("articles"), F.col("count")
    weight = F.log1p((articles - d + 0.5) / (d + 0.5))
    weighted = small_side(wanted.join(frequencies, "word").select("search", "word", weight.alias("weight")))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    scored = (index.join(weighted, "word").groupBy("search", "item_id")
              .agg(F.sum(F.col("weight") * f * (SATURATION + 1) / (f + held_back)).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc(F.round("score", PLACES)), "item_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("search", "rank", "item_id", "score"))
