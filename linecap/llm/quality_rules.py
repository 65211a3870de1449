"""Document quality rules: a threshold table compiled into one projection.

Every rule bounds one measure of a document. The measures are Spark SQL
expressions over the whole text (length, symbols, stop words, repeated lines
and repeated word runs), and the table is compiled into a single boolean
column, so a document is judged where it is read: no shuffle and no Python.

The stop-word ratio grants one stop word, so that short clean texts pass.

Edge cases: a NULL or empty text has no words and measures of 0, and fails the
length rule. Its other ratios are 0. Repeated rows
are judged alike. Columns of the input that clash with an output column are
replaced by it; all others pass through.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.llm.corpus import WORD_SPACE, corpus_table, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "au avec dans de des du elle en est et la le les ou par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für ist mit nicht sich sie und von zu "
    "al con del el es las lo los no para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """``low <= measure <= high``; an open side is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Production thresholds. Ratios are shares of the document's words or lines.
RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("odd_word_length", "mean_word_length", low=2, high=12),
    Rule("symbols", "symbol_ratio", high=0.05),
    Rule("no_stop_words", "stop_word_ratio", low=0.05),
    Rule("repeated_lines", "dup_line_ratio", high=0.35),
    Rule("repeated_runs", "repeat_word_ratio", high=0.2),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _removed(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to.

    ``n_repeat_words`` counts the words covered by runs of five words that occur
    twice or more in the document, the first occurrence included.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    own = [c for c in docs.columns if c not in MEASURES]
    df = docs.select(*own, words_of(t).alias("_w"), F.filter(F.split(t, "\n"), lambda x: _removed(x, WORD_SPACE) != "").alias("_l"))
    starts = F.sequence(F.lit(0), F.size("_w") - WINDOW)
    run = F.transform(starts, lambda i: F.xxhash64(*[F.get("_w", i + k) for k in range(WINDOW)]))
    df = df.withColumns({"_n": F.size("_w"), "_r": F.when(F.size("_w") >= WINDOW, run)})
    placed = F.sort_array(F.transform("_r", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_s", F.when(F.size(F.array_distinct("_r")) < F.size("_r"), placed))
    twice = F.filter("_s", lambda x, i: (x["h"] == F.get("_s", i - 1)["h"]) | (x["h"] == F.get("_s", i + 1)["h"]))
    df = df.withColumn("_p", F.when(F.col("_s").isNotNull(), F.sort_array(F.transform(twice, lambda x: x["i"]))))
    covered = F.aggregate(
        "_p",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )
    n = F.greatest(F.col("_n"), F.lit(1))
    stops = F.size(F.filter("_w", lambda w: w.isin(*STOP_WORDS, *[x.capitalize() for x in STOP_WORDS])))
    df = df.withColumns(
        {
            "n_words": F.col("_n").cast("long"),
            "word_chars": F.length(_removed(t, WORD_SPACE)).cast("long"),
            "n_symbols": (F.length(t) - F.length(_removed(t, SYMBOLS))).cast("long"),
            "n_dup_lines": (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "stop_word_ratio": (stops + 1) / n,
            "n_lines": F.size("_l"),
        }
    )
    df = df.withColumns(
        {
            "mean_word_length": F.col("word_chars") / n,
            "symbol_ratio": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_word_ratio": F.col("n_repeat_words") / n,
        }
    )
    return df.drop("_w", "_l", "_n", "_r", "_s", "_p")


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules a measured document breaks, as one array column."""

    def broken(r: Rule) -> Column:
        m = F.col(r.measure)
        bounds = [m < r.low] * (r.low is not None) + [m > r.high] * (r.high is not None)
        return F.when(reduce(lambda a, b: a | b, bounds), F.lit(r.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with their measures, ``broken_rules`` and ``kept``.

    The row number in ``kept`` is always true. It keeps the optimiser from moving a
    filter on ``kept`` below the projection, where every use of a measure would
    compute it again.
    """
    df = with_measures(docs.drop("broken_rules", "kept"), text).withColumn("broken_rules", compile_rules(rules))
    return df.withColumn("kept", (F.size("broken_rules") == 0) & (F.monotonically_increasing_id() >= 0))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document; the base verdict needs ten words
    and at most a fifth of them in repeated runs."""
    df = judge(corpus_table(spark, base, "documents").select("doc_id", "text"))
    n = F.col("n_words")
    base_failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    return df.select("doc_id", *MEASURES, base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "broken_rules")
