"""Remove boilerplate lines: lines that many different sites share.

The spread of a line is the number of distinct sites it stands on.  A HyperLogLog
sketch of sites is kept per line hash and merged by aggregation, so the cost does not
depend on how often a line occurs.  Lines whose estimate lies near the threshold get
an exact distinct count before any decision.  Everything is a DataFrame expression.

Short lines recur by chance, long ones do not: a line needs fewer sites the longer it
is, and never more than half of all sites (see :func:`sites_needed`).

The lines of a copied text stand on many sites too.  They are told from boilerplate by all
that stands around them on their pages: pages with exactly the same other lines count as one
page on one site, and most of the pages left must differ in the longest of their other lines,
compared by the smallest hash of its word triples, which edited copies mostly have in common.
A boilerplate line is cut from every page, even if nothing else is left of it; copied
texts are left for near-duplicate removal to judge.

In a table of fewer than LEAST_SITES sites, every page counts as a site of its own.

Defined results for odd input: a null text stays null; a null site counts as one site;
blank lines are never removed; lines are compared without the white space around them;
repeated rows are treated alike; other columns are carried along and never read; texts of any
length are read whole; nothing depends on the order of rows, so ties need no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import BLANKS, broadcast_if_small, materialised

#: Sketch size as a power of two; the relative standard error is 1.04 / sqrt(2 ** LOG_K).
LOG_K = 8


#: A line needs one site less for every so many characters.
CHARS_PER_SITE = 20
#: No line is boilerplate on fewer sites than this.
LEAST_SITES = 3
#: Lines of fewer words are similar only if they are equal: one word is much of what they say.
LEAST_WORDS = 12
KIN_BITS = (1 << 40) - 1

def _line_hash(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.xxhash64(bare))


def _hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), _line_hash)


def _page() -> Column:
    return F.xxhash64("doc_id", "text")


def sites_needed(size: Column, n_sites: int, min_sites: int) -> Column:
    """Sites that make a line of ``size`` characters boilerplate: ``min_sites``, less for a
    long line or where half of all ``n_sites`` are fewer, but LEAST_SITES at least."""
    by_size = F.lit(min_sites) - F.floor(size / CHARS_PER_SITE)
    return F.greatest(F.lit(min(LEAST_SITES, min_sites)), F.least(by_size, F.lit((n_sites + 1) // 2)))


def _kin(line: Column) -> Column:
    """Smallest hash of the word triples of a line, equal for most pairs of similar lines; the
    hash of a short line."""
    def smallest(words: Column) -> Column:
        triples = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))),
                              lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.when(F.size(words) >= LEAST_WORDS, F.array_min(triples))

    # The outer transform binds the words, which would be split again for every triple otherwise.
    bound = F.transform(F.array(F.split(line, f"[{BLANKS}]+")), smallest)
    return F.coalesce(F.get(bound, F.lit(0)), F.xxhash64(line))


def _lines(docs: DataFrame, site: Column) -> DataFrame:
    """One row per line that is not blank: page, site, hash, size and hash of the similar lines."""
    bare = docs.select(_page().alias("page"), site.alias("site"),
                       F.explode(F.split("text", "\n", -1)).alias("bare")).withColumn("bare", F.btrim("bare", F.lit(BLANKS)))
    return bare.filter("bare != ''").select("page", "site", F.xxhash64("bare").alias("line"), F.length("bare").alias("size"),
                                            _kin(F.col("bare")).alias("kin"))


def shared_lines(lines: DataFrame, n_sites: int, min_sites: int) -> DataFrame:
    """Hashes of the lines that stand on as many distinct sites as they need."""
    spread = materialised(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG_K)).alias("sketch"), F.max("size").alias("size"))
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"),
                sites_needed(F.col("size"), n_sites, min_sites).alias("needed"))
        .filter(F.col("sites") >= F.col("needed") * (1 - _margin())))
    near = spread.filter(F.col("sites") <= F.col("needed") * (1 + _margin())).select("line", "needed")
    exact = (lines.join(broadcast_if_small(materialised(near), 24), "line")
             .groupBy("line", "needed").agg(F.count_distinct("site").alias("sites")).filter("sites >= needed"))
    sure = spread.filter(F.col("sites") > F.col("needed") * (1 + _margin()))
    return materialised(sure.select("line", "needed").unionByName(exact.select("line", "needed")))


def widespread_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """Hashes of the boilerplate lines: shared by enough sites whose pages differ otherwise."""
    where = F.coalesce(F.col(site).cast("string"), F.lit(""))
    n_sites = docs.select(where).distinct().count()
    if n_sites < LEAST_SITES:
        where = _page().cast("string")
        n_sites = docs.select(where).distinct().count()
    lines = materialised(_lines(docs, where))
    shared = broadcast_if_small(shared_lines(lines, n_sites, min_sites), 24)
    # The longest other line says most about a page: its size and kin in one number.  An edited
    # form of a shared line marks an edited copy, and all of these count as one text, kin 0.
    kin = F.when(F.col("form"), 0).otherwise(F.col("kin").bitwiseAND(F.lit(KIN_BITS)))
    ranked = F.shiftleft(F.least("size", F.lit(1 << 22)).cast("long"), 40).bitwiseOR(kin)
    forms = lines.join(shared, "line").select("kin").distinct().withColumn("form", F.lit(True))
    around = (lines.join(shared, "line", "left_anti").join(broadcast_if_small(materialised(forms), 17), "kin", "left")
              .groupBy("page").agg(F.max(ranked).bitwiseAND(F.lit(KIN_BITS)).alias("kin"), F.bit_xor("line").alias("others")))
    # One site stands for each surrounding text, chosen by hash so that the choices spread.
    texts = (lines.join(shared, "line").select("page", "site", "line", "needed").distinct()
             .join(around, "page", "left").groupBy("line", "needed", "kin", "others")
             .agg(F.min(F.struct(F.xxhash64("site", "others"), "site"))["site"].alias("site")))
    differing = texts.groupBy("line", "needed").agg(
        F.count("*").alias("texts"), F.count_distinct("site").alias("sites"), F.count_distinct(F.coalesce("kin", F.lit(0))).alias("kins"))
    return materialised(differing.filter("sites >= needed and 2 * kins > texts + 1").select("line"))


def _margin() -> float:
    """Four standard errors of a sketch."""
    return 4 * 1.04 / 2 ** (LOG_K / 2)


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with the boilerplate lines cut out of the text; ``min_sites`` is what a short line needs.

    Adds n_lines and n_removed, which replace input columns of these names."""
    common = broadcast_if_small(widespread_lines(docs, site, min_sites), 16)
    key = _page()
    found = (docs.select(key.alias("key"), F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line"))
             .join(common, "line").groupBy("key").agg(F.collect_set("line").alias("common")))
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("old"), key.alias("key"))
    kept = F.filter(F.split("old", "\n", -1),
                    lambda line: ~F.coalesce(F.array_contains("common", _line_hash(line)), F.lit(False)))
    cut = (packed.join(found, "key", "left")
           .withColumn("kept", F.when(F.col("common").isNotNull(), kept))
           .withColumn("new", F.array_join("kept", "\n"))
           .withColumn("cut", F.col("kept").isNotNull()))
    n_lines = F.coalesce(F.size(F.split("old", "\n", -1)), F.lit(0))
    return cut.select(
        *[(F.when(F.col("cut"), F.col("new")).otherwise(F.col("old")) if c == "text" else F.col("row")[c]).alias(c)
          for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col("old").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("cut"), n_lines - F.size("kept")).otherwise(0).cast("long").alias("n_removed"))


def cut_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``remove_boilerplate`` with the columns of ``docs`` alone; a column n_chars follows the text."""
    cut = remove_boilerplate(docs.drop("n_lines", "n_removed"), site, min_sites)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return cut.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")])
