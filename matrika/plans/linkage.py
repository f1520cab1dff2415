"""Finding women entered twice under different record numbers.

Probabilistic record linkage: two entries are compared in what identifies a
woman (names, date of birth, village) and in her answers. How much an agreement
says is learned from the entries themselves, without labelled pairs.

* Chance: how often two different women agree is counted on pairs of entries
  put together at random, and from the frequency of each identifying value.
* Candidates: one identifying column may be wrong, so entries are compared if
  they agree in all others. Groups that share common values are divided by
  answers, of which not all can be wrong.
* Matches: expectation-maximisation over the counts of agreement patterns
  estimates how often entries of one woman agree, and how many pairs there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matrika.session import fresh_folder

#: Outcomes of comparing an identifying column.
DIFFERENT, ALIKE, EQUAL, MISSING = range(4)
#: Answers that differ count up to this number; more are as many.
MOST_DIFFERENT = 5


def _compare(a: Column, b: Column) -> Column:
    """Equal, alike (one or two letters changed), different or missing."""
    a, b = a.cast("string"), b.cast("string")
    return (
        F.when(a.isNull() | b.isNull(), MISSING)
        .when(a == b, EQUAL)
        .when(F.levenshtein(a, b, 2) >= 0, ALIKE)
        .otherwise(DIFFERENT)
    )


def _patterns(pairs: DataFrame, identity: Sequence[str], answers: Sequence[str]) -> DataFrame:
    """``pairs`` of structs a and b with one column for each identifying column, and ``answers`` that differ."""
    differ = reduce(Column.__add__, [F.when(F.col(f"a.{c}") != F.col(f"b.{c}"), 1).otherwise(0) for c in answers])
    compared = {f"{c}_like": _compare(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in identity}
    return pairs.withColumns({**compared, "answers_differ": F.least(differ, F.lit(MOST_DIFFERENT))})


def _random_pairs(entries: DataFrame, within: str) -> DataFrame:
    """Every entry with another one of the same ``within`` that has nothing to do with it."""
    entry = F.struct(*entries.columns)
    # Many small groups, so that a large state is no single task.
    group = Window.partitionBy(within, F.pmod(F.xxhash64(F.lit(1), *entries.columns), F.lit(4096))).orderBy(
        F.xxhash64(F.lit(2), *entries.columns)
    )
    return entries.select(entry.alias("a"), F.lead(entry).over(group).alias("b")).where("b is not null")


def candidate_pairs(
    entries: DataFrame, key: str, within: str, identity: Sequence[str], answers: Sequence[str], group_size: int = 50
) -> DataFrame:
    """Pairs (a, b) of entries of one ``within`` that agree in all identifying columns but one.

    A group of more than ``group_size`` entries with the same values is divided
    three times, each time by another third of the answers: with at most two
    answers wrong, two entries of one woman still meet.
    """
    keys = []
    for left_out in identity:
        columns = [c for c in identity if c != left_out]
        whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
        keys.append(F.when(whole, F.xxhash64(F.lit(left_out), within, *columns)))
    # Most entries share no group. They are left out by their keys alone, before whole entries are moved.
    keyed = entries.select(key, F.explode(F.array_compact(F.array(*keys))).alias("_group"))
    shared = keyed.withColumn("_size", F.count("*").over(Window.partitionBy("_group"))).where(F.col("_size") > 1)
    thirds = [F.xxhash64("_group", F.lit(i), *answers[i::3]) for i in range(3)]
    divided = F.when(F.col("_size") > group_size, F.array(*thirds)).otherwise(F.array("_group"))
    members = entries.join(shared, key).select(*entries.columns, F.explode(divided).alias("_group"))
    entry = F.struct(*entries.columns)
    a = members.select("_group", entry.alias("a"))
    b = members.select("_group", entry.alias("b"))
    return (
        a.join(b, "_group")
        .where(F.col(f"a.{key}") > F.col(f"b.{key}"))
        .groupBy(F.col(f"a.{key}").alias("_a"), F.col(f"b.{key}").alias("_b"))
        .agg(F.first("a").alias("a"), F.first("b").alias("b"))
        .select("a", "b")
    )


def fit_matches(
    patterns: np.ndarray, counts: np.ndarray, chance: Sequence[np.ndarray], pairs: float, turns: int = 200
) -> np.ndarray:
    """The probability that pairs of each pattern are matches, by expectation-maximisation.

    ``patterns`` has a row of outcomes for each pattern, ``chance`` the
    probability of every outcome between different women, column by column,
    and ``pairs`` is the number of all pairs, compared or not. Those not
    compared are taken to be no matches.
    """
    columns = range(patterns.shape[1])
    by_chance = np.prod([chance[c][patterns[:, c]] for c in columns], axis=0) * pairs
    # To start with, matches mostly agree.
    agree = [np.full(len(p), 0.1 / (len(p) - 1)) for p in chance]
    for share in agree[:-1]:
        share[EQUAL] = 0.9
    agree[-1] = 0.5 ** np.arange(1, len(agree[-1]) + 1)
    matches = counts.sum() / 2
    for _ in range(turns):
        own = np.prod([agree[c][patterns[:, c]] for c in columns], axis=0) * matches
        probability = own / (own + by_chance)
        found = probability * counts
        matches = found.sum()
        for c in columns:
            share = np.bincount(patterns[:, c], found, len(chance[c])) + 0.01
            agree[c] = share / share.sum()
    return probability


def duplicate_entries(
    entries: DataFrame, key: str, within: str, identity: Sequence[str], answers: Sequence[str]
) -> DataFrame:
    """Pairs of entries judged to be one woman: ``key``, other_``key`` and match_probability (0.5 to 1).

    ``entries`` has one row for each ``key``, which is never compared itself;
    the larger of a pair comes first. Only entries with equal ``within``
    (a state, for example) are compared. At most one of the ``identity``
    columns and two of the ``answers`` of one woman should differ or be
    missing. NULL answers count as neither equal nor different.

    Only the counts of agreement patterns reach Spark's driver: their number
    depends on the columns, not on the rows.
    """
    spark, work = entries.sparkSession, fresh_folder(entries.sparkSession, "linkage")
    entries.select(key, within, *identity, *answers).write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    compared = [*[f"{c}_like" for c in identity], "answers_differ"]
    _patterns(candidate_pairs(entries, key, within, identity, answers), identity, answers).select(
        F.col(f"a.{key}").alias(key), F.col(f"b.{key}").alias(f"other_{key}"), *compared
    ).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")

    counted = pairs.groupBy(*compared).count().collect()
    if not counted:
        return pairs.select(key, f"other_{key}", F.lit(None).cast("double").alias("match_probability"))
    strata = entries.groupBy(within).count()
    all_pairs = strata.agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).first()[0]
    random = _patterns(_random_pairs(entries, within), identity, answers).groupBy(*compared).count().collect()
    chance = []
    for place, column in enumerate(compared):
        outcomes = np.full(4 if column != "answers_differ" else MOST_DIFFERENT + 1, 0.5)
        np.add.at(outcomes, [row[place] for row in random], [row["count"] for row in random])
        outcomes /= outcomes.sum()
        if column != "answers_differ":
            # Equal values are rare among random pairs; the values' own frequencies are exact.
            same = entries.where(F.col(identity[place]).isNotNull()).groupBy(within, identity[place]).count()
            equal = same.agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).first()[0] or 0.0
            outcomes[EQUAL] = max(equal, 0.5) / all_pairs
        chance.append(outcomes)
    patterns = np.array([row[:-1] for row in counted])
    probability = fit_matches(patterns, np.array([row["count"] for row in counted], float), chance, all_pairs)
    judged = [(*map(int, p), float(q)) for p, q in zip(patterns, probability) if q >= 0.5]
    schema = ", ".join(f"{c} int" for c in compared) + ", match_probability double"
    # One row for each pattern, so small whatever the number of pairs.
    return pairs.join(F.broadcast(spark.createDataFrame(judged, schema)), compared).select(
        key, f"other_{key}", "match_probability"
    )
