"""Why states differ, and when the answers delivered for a state change in kind."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.codebooks import REPORT_STATES
from matrika.functions.parsing import state_name
from matrika.operators.prepare import exclude_sentinel
from matrika.plans.ingest import ingest_tables
from matrika.sources.tables import survey_files

#: Factors that divide a gap, with the columns that make up each one's codes.
GAP_FACTORS = {
    "occupation_status": ("occupation_status",),
    "highest_qualification": ("highest_qualification",),
    "both": ("occupation_status", "highest_qualification"),
}


def state_gap_parts(survey: DataFrame) -> DataFrame:
    """The gap in mean age at first conception between every two states, in two parts.

    composition is what comes from women having other occupations or schooling,
    effect what comes from like women conceiving at other ages; they add up to
    the gap. Missing answers are a code of their own. A code that only one of
    two states has adds nothing to effect.
    """
    columns = ("occupation_status", "highest_qualification")
    codes = [
        F.struct(F.lit(name).alias("factor"), *[(F.col(c) if c in used else F.lit(None).cast("int")).alias(f"by_{c}") for c in columns])
        for name, used in GAP_FACTORS.items()
    ]
    key = ["factor", *[f"by_{c}" for c in columns]]
    # One row for each state and code from here on.
    sums = (
        exclude_sentinel(survey, "age_at_first_conception")
        .select("state_code", "age_at_first_conception", F.inline(F.array(*codes)))
        .groupBy("state_code", *key)
        .agg(F.count("*").alias("n"), F.sum("age_at_first_conception").alias("total"))
    )
    state = Window.partitionBy("factor", "state_code")
    rows, total = F.sum("n").over(state), F.sum("total").over(state)
    shares = sums.select(
        "state_code", *key, (F.col("n") / rows).alias("share"), (F.col("total") / F.col("n")).alias("mean"), (total / rows).alias("state_mean")
    )
    by_state = F.map_from_entries(F.collect_list(F.struct("state_code", F.struct("share", "mean"))))
    means = shares.groupBy("factor", "state_code").agg(F.first("state_mean").alias("state_mean")).groupBy("factor")
    means = means.agg(F.map_from_entries(F.collect_list(F.struct("state_code", "state_mean"))).alias("state_means"))
    pairs = [F.struct(F.lit(a).alias("one"), F.lit(b).alias("other")) for a, b in combinations(sorted(REPORT_STATES), 2)]
    met = (
        shares.groupBy(*key)
        .agg(by_state.alias("states"))
        .select("factor", "states", F.inline(F.array(*pairs)))
        .select("factor", "one", "other", F.try_element_at("states", "one").alias("a"), F.try_element_at("states", "other").alias("b"))
    )
    p, q = F.coalesce("a.share", F.lit(0.0)), F.coalesce("b.share", F.lit(0.0))
    mean_a, mean_b = F.coalesce("a.mean", "b.mean"), F.coalesce("b.mean", "a.mean")
    parts = met.groupBy("factor", "one", "other").agg(
        F.sum((q - p) * (mean_a + mean_b) / 2).alias("composition"), F.sum((mean_b - mean_a) * (p + q) / 2).alias("effect")
    )
    gap = F.try_element_at("state_means", "other") - F.try_element_at("state_means", "one")
    return (
        parts.join(means, "factor")
        .select(state_name("one").alias("state"), state_name("other").alias("other_state"), "factor", gap.alias("gap"), "composition", "effect")
        .where("gap is not null")
    )


#: Columns whose codes are followed through a state's deliveries.
FOLLOWED = (
    "ever_conceived",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
)


def _information(counts: np.ndarray) -> np.ndarray:
    """n * ln(n / all) summed over the codes, for each row of counts."""
    rows = counts.sum(axis=-1)
    return (counts * np.log(np.maximum(counts, 1))).sum(axis=-1) - rows * np.log(np.maximum(rows, 1))


def steady_periods(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of code counts into periods with steady shares: each period's start.

    Of all cuts the one with the highest information less ``penalty`` for each
    period after the first. Dynamic programming finds it; starts are held in
    blocks, and a block is passed over if even its best start, followed by a
    free cut at the block's end, can't win. On steady answers that leaves few
    starts to try for each file.
    """
    size = len(counts)
    until = np.vstack([np.zeros(counts.shape[1]), np.cumsum(counts, axis=0, dtype=float)])
    best, came_from = np.full(size + 1, penalty), np.zeros(size + 1, int)
    step = max(16, int(size**0.5))
    closed, bounds = [], []
    for end in range(1, size + 1):
        start = len(closed) * step
        scores = best[start:end] + _information(until[end] - until[start:end])
        top = int(np.argmax(scores))
        value, place = scores[top], start + top
        if closed:
            limits = np.array(bounds) + _information(until[end] - until[closed])
            for block in np.argsort(-limits):
                if limits[block] <= value:
                    break
                first = block * step
                scores = best[first : first + step] + _information(until[end] - until[first : first + step])
                if scores.max() > value:
                    value, place = scores.max(), first + int(np.argmax(scores))
        best[end], came_from[end] = value - penalty, place
        if end - start == step:
            closed.append(end)
            bounds.append((best[start:end] + _information(until[end] - until[start:end])).max())
    starts = [int(came_from[size])]
    while starts[-1]:
        starts.append(int(came_from[starts[-1]]))
    return starts[::-1]


_PERIODS = (
    "state string, column_name string, period int, code int, first_file_id bigint, last_file_id bigint,"
    " starts_at timestamp, n bigint, share double"
)


def _periods(group: pd.DataFrame) -> pd.DataFrame:
    """Periods of one state and column from its code counts for each file."""
    table = group.pivot_table(index=["delivered_at", "file_id"], columns=group["code"].astype("Float64").fillna(np.inf), values="n", aggfunc="sum", fill_value=0)
    counts, files = table.to_numpy(), table.index.to_frame(index=False)
    starts = steady_periods(counts, counts.shape[1] / 2 * np.log(counts.sum()))
    out = []
    for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(counts)]), 1):
        n = counts[start:end].sum(axis=0)
        for code in np.flatnonzero(n):
            value = table.columns[code]
            out.append(
                (group["state"].iloc[0], group["column_name"].iloc[0], number, None if np.isinf(value) else int(value))
                + (files["file_id"][start], files["file_id"][end - 1], files["delivered_at"][start], n[code], n[code] / n.sum())
            )
    names = [part.split()[0] for part in _PERIODS.split(", ")]
    return pd.DataFrame(out, columns=names).astype({"code": "Int64"})


def steady_answer_periods(survey: DataFrame, files: DataFrame) -> DataFrame:
    """Periods of deliveries with steady shares of answers, per state and coded column.

    A state's files are taken in order of delivery. A new period starts where
    the answers change in kind by more than chance explains (the Bayesian
    information criterion decides). One row per period and code that occurs in
    it; steady answers give a single period. What one task holds is the code
    counts of a state's files, never its rows.
    """
    codes = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in FOLLOWED]
    counts = survey.select("state", "file_id", F.inline(F.array(*codes))).groupBy("state", "column_name", "file_id", "code").agg(F.count("*").alias("n"))
    ordered = counts.join(files.select("file_id", "delivered_at"), "file_id")
    return ordered.groupBy("state", "column_name").applyInPandas(_periods, _PERIODS)


def run_state_gap_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of the gaps between states over a tables folder."""
    return state_gap_parts(ingest_tables(spark, tables_dir))


def run_steady_answer_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady answers over a tables folder."""
    return steady_answer_periods(ingest_tables(spark, tables_dir), survey_files(spark, tables_dir))
