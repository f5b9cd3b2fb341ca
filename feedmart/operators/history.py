"""How the news changed: the versions of each article, and the words that rose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.dedup import deduplicate_news

#: Runs of letters with their combining marks, and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
DAYS_BEFORE = 7


def article_versions(news: DataFrame) -> DataFrame:
    """The successive versions of every article, the rows with one exact link in order of date,
    with the time each was current and whether title and text changed.

    Texts are compared by their digests, so that the long ones never leave their partition."""
    linked = news.where(F.col("item_url").isNotNull() & (F.col("item_url") != ""))
    narrow = linked.select("item_id", "item_url", "item_date", "source_id",
                           *[F.sha2(c, 256).alias(c) for c in ("item_title", "item_description")])
    link = Window.partitionBy("item_url").orderBy("item_date")

    def changed(column: str):
        same = F.lag(column).over(link).eqNullSafe(F.col(column))
        return F.when(F.col("version") > 1, ~same)
    return (deduplicate_news(narrow).withColumn("version", F.row_number().over(link).cast("long"))
            .select("item_id", "item_url", "version", F.col("item_date").alias("valid_from"),
                    F.lead("item_date").over(link).alias("valid_to"),
                    changed("item_title").alias("title_changed"), changed("item_description").alias("text_changed")))


def trending_words(news: DataFrame, top: int = 10) -> DataFrame:
    """For each day, the headline words whose share of the articles rose most against the seven
    days before: day, rank, word, count and week_count.

    Articles are first counted by day and word; each count then adds to the week of the seven days
    after it.  Shares are compared as whole numbers: within a day, n/N - p/P orders words like n P - p N."""
    articles = deduplicate_news(news.select("item_id", "item_url", "item_date", "source_id", "item_title"))
    titles = articles.select(F.to_date("item_date").alias("day"), F.replace("item_title", F.lit("&amp;"), F.lit("&")).alias("title"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0)))
    # The word NULL stands for the article itself, so that totals and words are counted in one pass.
    counted = (titles.select("day", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(words, F.array()))).alias("word"))
               .groupBy("day", "word").agg(F.count("*").alias("n")))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(DAYS_BEFORE)), lambda k: F.struct(
        F.date_add("day", k).alias("day"), F.when(k == 0, F.col("n")).otherwise(0).alias("n"),
        F.when(k > 0, F.col("n")).otherwise(0).alias("p")))
    both = (counted.select("word", F.inline(weeks)).groupBy("day", "word")
            .agg(F.sum("n").alias("count"), F.sum("p").alias("week_count")).where(F.col("count") > 0))
    totals = both.where(F.col("word").isNull()).select("day", F.col("count").alias("_all"), F.col("week_count").alias("_week"))

    def exact(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    rise = exact("count", "_week") - exact("week_count", "_all")
    best = Window.partitionBy("day").orderBy(F.desc("_rise"), "word")
    return (both.where(F.col("word").isNotNull()).join(totals.where(F.col("_week") > 0), "day").withColumn("_rise", rise)
            .where(F.col("_rise") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("day", "rank", "word", "count", "week_count"))


def volume_anomalies(news: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Days on which a source published far more or fewer articles than on the same weekday of the
    four weeks before: source_id, day, count and the expected count, their mean.

    Far means by more than three times the root of the expected count, or by more than 3 where less
    than one article is expected.  Each day's count adds to the expectation of the four days that it
    bears on, so silent days appear without a calendar.  With S the sum over the four weeks, the
    comparison is one of whole numbers: (4 count - S)^2 > 36 S."""
    articles = deduplicate_news(news.select("item_id", "item_url", "item_date", "source_id"))
    counted = articles.groupBy("source_id", F.to_date("item_date").alias("day")).agg(F.count("*").alias("n"))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: F.struct(
        F.date_add("day", k * 7).alias("day"), F.when(k == 0, F.col("n")).otherwise(0).alias("n"),
        F.when(k > 0, F.col("n")).otherwise(0).alias("p")))
    days = (counted.select("source_id", F.inline(weeks)).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .groupBy("source_id", "day").agg(F.sum("n").alias("count"), F.sum("p").alias("past")))
    apart = F.abs(4 * F.col("count") - F.col("past")).cast("decimal(18,0)")
    far = F.when(F.col("past") < 4, apart > 12).otherwise(apart * apart > 36 * F.col("past"))
    return days.where(far).select("source_id", "day", "count", (F.col("past") / 4).alias("expected"))
