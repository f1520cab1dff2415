"""Quality rules whose cutoffs provably reject few good documents.

Rules compare a text's symbols, capitals, word lengths, repeated lines and
repeated words with cutoffs that get stricter from level to level. Labelled
good documents show how many each level would reject. In every language the
strictest level is used whose false rejections are below a limit with high
confidence, by the exact binomial distribution. Levels are tested from the
laxest on and no further than the first that fails, so only the number of
languages needs a correction for multiple tests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.llm.storage import read_table, stored

_WORD = r"[^\x20\x09-\x0D]+"

#: Cutoffs of each rule by level, from lax to strict; a document above one is rejected.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.04),
    "capital_share": (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    "mean_word_length": (60, 40, 30, 25, 20, 18, 16, 14),
    "repeated_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35),
    "repeated_word_share": (0.5, 0.48, 0.46, 0.44, 0.42, 0.4, 0.38, 0.35),
}
LEVELS = len(CUTOFFS["symbol_share"])


def _repeated_words(words: Column, triples: Column) -> Column:
    """How many words stand in a three-word window that occurs more than once."""
    numbered = F.sort_array(F.transform(triples, lambda x, i: F.struct(x.alias("triple"), i.alias("at"))))
    pairs = F.zip_with(
        numbered,
        F.slice(numbered, 2, F.size(numbered)),
        lambda a, b: F.when(a["triple"] == b["triple"], F.array(a["at"], b["at"])),
    )
    starts = F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))
    inside = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    return F.when(F.size(F.array_distinct(triples)) < F.size(triples), F.size(F.array_distinct(inside))).otherwise(0)


def quality_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text and the level from which on the rules reject it.

    doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and reject_level. A null text has no words. All of it is one
    projection: no row meets another.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    triples = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(3))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    measured = (
        docs.select(F.col("doc_id").cast("long"), "lang", text.alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))
        .withColumn("lines", lines)
        .withColumn("triples", triples)
        .select(
            "doc_id",
            "lang",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
            _repeated_words(F.col("words"), F.col("triples")).cast("long").alias("n_repeat_words"),
            F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        )
    )
    chars = F.greatest("word_chars", F.lit(1))
    words = F.greatest("n_words", F.lit(1))
    values = {
        "symbol_share": F.col("n_symbols") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "mean_word_length": F.col("word_chars") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }
    first = []
    for rule, cutoffs in CUTOFFS.items():
        level = F.lit(LEVELS + 1)
        for number in range(LEVELS, 0, -1):
            level = F.when(values[rule] > cutoffs[number - 1], number).otherwise(level)
        first.append(level)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "reject_level": F.least(*first)}).drop("n_lines", "n_capitals")


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """The binomial probability of ``k`` or fewer in ``n`` draws at ``p``, summed exactly in logarithms."""
    none = n * math.log1p(-p)
    odds = math.log(p / (1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(none.alias("term"), none.alias("total"))
    more = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add, lambda s: s["total"])
    return F.exp(F.when(k > 0, more).otherwise(none))


def certified_levels(measures: DataFrame, good_ids: DataFrame, risk: float, doubt: float) -> DataFrame:
    """For each language of labelled good documents, the strictest level that is safe: lang, safe_level.

    Safe means that at most a share ``risk`` of good documents is rejected,
    with a probability of error of at most ``doubt`` over all languages.
    Levels are 0 (nothing rejected) to ``LEVELS``.
    """
    good = measures.where(~F.col("base_failed")).join(good_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    at = [F.count_if(F.col("reject_level") <= level).alias(f"k{level}") for level in range(1, LEVELS + 1)]
    counts = good.groupBy("lang").agg(F.count("*").alias("n"), *at)
    counts = counts.withColumn("languages", F.count("*").over(Window.partitionBy(F.lit(0))))
    safe = F.lit(0)
    for level in range(1, LEVELS + 1):
        k = F.col(f"k{level}")
        # More than the limit itself can't be safe, which spares the sum.
        passed = (k < risk * F.col("n")) & (chance_of_at_most(k, F.col("n"), risk) <= doubt / F.col("languages"))
        safe = F.when(passed, level).otherwise(safe)
    return counts.select("lang", safe.alias("safe_level"))


def quality_verdicts(docs: DataFrame, good_ids: DataFrame, risk: float = 0.03, doubt: float = 0.05) -> DataFrame:
    """Counts and verdict for every document: the columns of the measures but lang, and kept.

    ``good_ids`` names labelled good documents by doc_id. A text fails the
    base if it has fewer than 50 words or over half of them in repeated
    three-word windows; others fail if the level certified for their language
    rejects them. Languages with too few labels to certify anything keep all.
    A null lang is a language of its own. Rows with null or repeated doc_ids
    each give a row; other columns are ignored; an empty table gives none.
    """
    measures = stored(quality_measures(docs), "quality_measures")
    levels = stored(certified_levels(measures, good_ids, risk, doubt), "quality_levels")
    named = levels.select(F.col("lang").alias("level_lang"), "safe_level")
    kept = ~F.col("base_failed") & (F.col("reject_level") > F.coalesce("safe_level", F.lit(0)))
    return (
        measures.join(named, F.col("lang").eqNullSafe(F.col("level_lang")), "left")
        .withColumn("kept", kept)
        .drop("lang", "level_lang")
    )


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all documents, certified on those that labels call good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return quality_verdicts(read_table(spark, tables_dir, "documents"), good)
