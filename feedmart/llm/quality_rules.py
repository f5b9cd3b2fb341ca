"""Quality filter: text statistics and a learned decision list, all as Spark expressions.

Every document gets a row of plain counts and shares.  From the labelled documents a
decision list is learned by sequential covering: a rule grows one threshold condition
at a time towards documents labelled bad, is pruned on documents held back from
growing, and takes the documents it covers out of the pool for the next rule.  The
list becomes one ordered Spark conditional expression, readable as it stands.

Defined results for odd input: a null or blank text has no words and fails the base
rules; documents without a label, or with a null one, only get scored; a label table
without bad documents gives an empty list, which keeps everything that passes the base
rules; extra columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import BLANKS, materialised, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares and means that the rules may test, made from the counts.
FEATURES = ["chars_per_word", "symbol_share", "mark_share", "capital_share", "dup_line_share",
            "repeat_share", "distinct_share", "n_words"]


def _repeat_words(grams: Column, ranked: Column) -> Column:
    """Words covered by windows that occur twice or more.  ``ranked`` has the windows
    (hash, place) in order, so equal windows are neighbours; it is null when all differ."""
    last = F.size(ranked) - 1
    places = F.sort_array(F.filter(F.transform(F.sequence(F.lit(0), last), lambda j: F.when(
        (F.get(ranked, j - 1)["hash"] == F.get(ranked, j)["hash"])
        | (F.get(ranked, j + 1)["hash"] == F.get(ranked, j)["hash"]), F.get(ranked, j)["place"])),
        lambda p: p.isNotNull()))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, p: F.struct((p + WINDOW).alias("end"),
                              (s["n"] + WINDOW - F.greatest(s["end"] - p, F.lit(0))).alias("n")))["n"]
    return F.when(ranked.isNull(), F.lit(0)).otherwise(covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the counts in ``COUNTS`` and the features, one row per document.

    Each step is a projection of its own, so that arrays used several times are
    computed once; sorting windows is left out for texts in which all of them differ."""
    text = F.coalesce("text", F.lit(""))
    step = docs.select("doc_id", text.alias("text"), word_array(text).alias("words"))
    step = step.select(
        "doc_id", "text", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.filter(F.split("text", "\n", -1), lambda l: F.length(F.btrim(l, F.lit(BLANKS))) > 0).alias("lines"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("grams"))
    step = step.withColumn("ranked", F.when(
        F.size("grams") > F.size(F.array_distinct("grams")),
        F.sort_array(F.transform("grams", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    without = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    counted = step.select(
        "doc_id", F.col("n").cast("long").alias("n_words"),
        (F.length("text") - without(BLANKS)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("grams"), F.col("ranked")).cast("long").alias("n_repeat_words"),
        "n_distinct", F.size("lines").alias("n_lines"), without("!?.,;:").alias("n_marks"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return counted.select(
        "doc_id", *COUNTS, share("word_chars", "n_words").alias("chars_per_word"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_marks", "word_chars").alias("mark_share"),
        share("n_capitals", "word_chars").alias("capital_share"), share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_distinct", "n_words").alias("distinct_share"))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


class Rule(NamedTuple):
    """A conjunction of conditions and the share of bad documents among those it covers."""

    conditions: list[Condition]
    precision: float

    def column(self) -> Column:
        return _all(self.conditions)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _all(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def _counts(rows: DataFrame, covers: list[Column]) -> list[tuple[int, int]]:
    """(bad, good) documents under each of ``covers``, in one pass."""
    sums = [F.sum(F.when(c & (F.col("bad") == b), 1).otherwise(0)) for c in covers for b in (1, 0)]
    flat = [x or 0 for x in rows.agg(*sums).first()]
    return list(zip(flat[::2], flat[1::2]))


def learn_rules(labelled: DataFrame, n_thresholds: int = 24, most_rules: int = 8, most_conditions: int = 3,
                precision: float = 0.8, least_bad: int = 5) -> list[Rule]:
    """A decision list for documents labelled bad (column ``bad`` 1 or 0, beside
    ``FEATURES`` and ``doc_id``).

    Every step is one aggregation over all labelled rows: values are binned by
    quantiles, the bins are counted per feature, and running sums over the few bins
    give the coverage of every possible threshold.  Growing takes the condition with
    the best gain in information on bad documents (as in rule induction by FOIL); a
    third of the rows is held back, on which the rule drops last conditions that do
    not raise its precision and must reach ``precision`` to be accepted."""
    probabilities = [i / n_thresholds for i in range(1, n_thresholds)]
    rows = materialised(labelled.select("doc_id", F.col("bad").cast("int").alias("bad"), *FEATURES).filter("bad in (0, 1)"))
    quantiles = rows.agg(*[F.percentile_approx(f, probabilities, 1000).alias(f) for f in FEATURES],
                         *[F.percentile_approx(F.when(F.col("bad") == 1, F.col(f)), probabilities, 1000).alias(f"bad_{f}")
                           for f in FEATURES]).first()
    cuts = {f: sorted({*(quantiles[f] or []), *(quantiles[f"bad_{f}"] or [])}) for f in FEATURES}
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    is_held = F.coalesce(held, F.lit(False))
    pool, rules = F.lit(True), []

    def place(feature: str) -> Column:
        value = F.col(feature)
        below = F.filter(F.array(*[F.lit(float(t)) for t in cuts[feature]]), lambda t: t < value)
        return F.struct(F.lit(feature).alias("feature"), F.size(below).alias("bin"))

    def bins(where: Column) -> dict[str, dict[int, tuple[int, int]]]:
        places = [place(f) for f in FEATURES if cuts[f]]
        out: dict = {f: {} for f in FEATURES}
        if places:
            for r in (rows.filter(where & ~is_held).select("bad", F.explode(F.array(*places)).alias("at"))
                      .groupBy("at.feature", "at.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()):
                out[r["feature"]][r["bin"]] = (r["bad"], r["n"] - r["bad"])
        return out

    while len(rules) < most_rules:
        conditions: list[Condition] = []
        while len(conditions) < most_conditions:
            best = _best_condition(bins(pool & _all(conditions)), cuts, least_bad)
            if best is None:
                break
            conditions.append(best)
        if not conditions:
            break
        shorter = [conditions[:k] for k in range(1, len(conditions) + 1)]
        held_back = _counts(rows.filter(pool & is_held), [_all(c) for c in shorter])
        share, _, bad, conditions = max(((b / (b + g) if b + g else 0.0, -len(c), b, c)
                                         for (b, g), c in zip(held_back, shorter)), key=lambda x: x[:2])
        if share < precision or bad == 0:
            break
        rules.append(Rule(conditions, share))
        pool = pool & ~_all(conditions)
    return rules


def _best_condition(bins: dict, cuts: dict, least_bad: int) -> Condition | None:
    """The threshold with the largest information gain over the rows binned so far;
    none if no threshold raises the share of bad documents."""
    from math import log2
    best, top = None, 1e-9
    for feature, counts in bins.items():
        bad, good = (sum(c[i] for c in counts.values()) for i in (0, 1))
        if not bad or not good:
            continue
        low_bad = low_good = 0
        for i, cut in enumerate(cuts[feature]):
            low_bad, low_good = (low + counts.get(i, (0, 0))[k] for k, low in enumerate((low_bad, low_good)))
            for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if b >= least_bad:
                    gain = b * (log2(b / (b + g)) - log2(bad / (bad + good)))
                    if gain > top:
                        best, top = Condition(feature, above, float(cut)), gain
    return best


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: the place of the first rule that
    covers a document, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i in reversed(range(len(rules))):
        out = F.when(rules[i].column(), F.lit(i + 1)).otherwise(out)
    return out


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document.  ``labels`` has doc_id and quality (1 good, 0
    bad).  A document is kept when it passes the base rules and no learned rule covers
    it; ``rule`` tells which one did."""
    stats = materialised(text_statistics(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("bad")).dropDuplicates(["doc_id"])
    rules = learn_rules(stats.filter(~failed).join(marks, "doc_id"))
    text = F.get(F.array(*[F.lit(str(r)) for r in rules]), F.col("place") - 1) if rules else F.lit(None).cast("string")
    return (stats.withColumn("base_failed", failed).withColumn("place", verdict(rules))
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("place").isNull()).alias("kept"),
                    F.when(~F.col("base_failed"), text).alias("rule")))
