"""Correcting inconsistent and missing answers instead of dropping rows.

:func:`answers_to_correct` finds the fewest answers of each inconsistent row
that must be wrong. :func:`corrected_survey` replaces them, and answers that
are missing, by those of a similar woman, the donor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import AREA_NAMES, CONCEPTION_LABELS, FP_METHOD_LABELS, ILLNESS_LABELS
from matrika.operators.edits import Rule, broken_rules, smallest_sets
from matrika.operators.ordinal import ordinal
from matrika.plans.ingest import INGEST_COLUMNS, INGEST_SCHEMA, ingest_tables, write_survey_table
from matrika.session import fresh_folder

#: Answers that are checked and filled in.
ANSWERS = (
    "rural",
    "age",
    "ever_conceived",
    "age_at_first_conception",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
)
#: Answers whose absence is a gap; no family-planning method is an answer in itself.
REQUIRED = tuple(c for c in ANSWERS if c != "fp_method_used")


def answer_rules() -> list[Rule]:
    """What a consistent survey row meets."""
    age, first, conceived = F.col("age"), F.col("age_at_first_conception"), F.col("ever_conceived")
    return [
        Rule(("age",), (age >= 15) & (age < 50)),
        Rule(("rural",), F.col("rural").isin(list(AREA_NAMES))),
        Rule(("ever_conceived",), conceived.isin(list(CONCEPTION_LABELS))),
        Rule(("illness_type",), F.col("illness_type").isin(list(ILLNESS_LABELS))),
        Rule(("occupation_status",), F.col("occupation_status").between(0, 16)),
        Rule(("highest_qualification",), F.col("highest_qualification").between(0, 9)),
        Rule(("fp_method_used",), F.col("fp_method_used").isin(list(FP_METHOD_LABELS))),
        Rule(("willing_to_get_pregnant",), F.col("willing_to_get_pregnant").between(0, 4)),
        Rule(("age_at_first_conception",), first >= 0),
        Rule(("age", "age_at_first_conception"), first <= age),
        # Follows from the rules on age: no age that is allowed reaches this one.
        Rule(("age_at_first_conception",), age.isNull() | (first < 50)),
        Rule(("ever_conceived", "age_at_first_conception"), (conceived != 1) | (first > 0)),
        Rule(("ever_conceived", "age_at_first_conception"), (conceived != 2) | (first == 0)),
    ]


def answers_to_correct(survey: DataFrame) -> DataFrame:
    """Every inconsistent row with all smallest sets of answers that can be wrong."""
    rules = answer_rules()
    # Exploding drops consistent rows. A filter would be moved below the parsing and repeat it for every rule.
    found = F.when(F.col("broken") != 0, F.array(smallest_sets("broken", rules)))
    checked = survey.withColumn("broken", broken_rules(rules))
    return checked.select("file_id", "record_id", F.explode(found).alias("smallest_sets"))


# --- filling in from donors ------------------------------------------------------
#
# Donors and rows to fill are first only counted, by the answers that decide who
# suits whom. A plan on these counts says which kind of row takes how many donors
# of which kind; rows are then numbered within their kind and dealt out by it.

#: What decides whether a donor suits a row.
_KIND = ("rural", "highest_qualification", "ever_conceived", "age", "age_at_first_conception")
_PLAN = "state_code int, row_kind long, first long, slot long, donor_kind long, donors long"


def _kind(columns: tuple[str, ...] = _KIND) -> Column:
    return F.xxhash64("state_code", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in columns])


def _suits(row: dict[str, float], donors: dict[str, np.ndarray]) -> np.ndarray:
    """Which donors' answers, put where ``row`` has none, leave it consistent."""
    fits = np.ones(len(donors["age"]), bool)
    for column in ("rural", "highest_qualification"):
        if not np.isnan(row[column]):
            fits &= donors[column] == row[column]
    conceived, age, first = row["ever_conceived"], row["age"], row["age_at_first_conception"]
    if np.isnan(first):
        if not np.isnan(conceived):
            fits &= donors["ever_conceived"] == conceived
        if not np.isnan(age):
            fits &= donors["age_at_first_conception"] <= age
    else:
        if np.isnan(conceived):
            fits &= (donors["ever_conceived"] == 1) == (first > 0)
        if np.isnan(age):
            fits &= donors["age"] >= first
    return fits


def _deal(state: pd.DataFrame, uses: int) -> pd.DataFrame:
    """The plan for one state: ``state`` has a row for each kind of donor and of row to fill."""
    donors = {c: values.to_numpy() for c, values in state[state["donor"]].items()}
    rows = state[~state["donor"]].sort_values("kind")
    spare = donors["rows"] * uses
    taken = np.zeros(len(spare), np.int64)
    plan = []
    for row in rows.to_dict("records"):
        suited = np.flatnonzero(_suits(row, donors) & (taken < spare))
        # The nearest first: by both ages, and a year for having conceived or not.
        distance = np.zeros(len(suited))
        for column in ("age", "age_at_first_conception", "ever_conceived"):
            if not np.isnan(row[column]):
                distance += np.abs(donors[column][suited] - row[column])
        nearest = suited[[distance.argmin()]] if len(suited) else suited
        if (spare[nearest] - taken[nearest]).sum() < row["rows"]:
            nearest = suited[np.argsort(distance, kind="stable")]
        first = 0
        for place in nearest.tolist():
            count = min(int(row["rows"]) - first, int(spare[place] - taken[place]))
            plan.append((row["state_code"], row["kind"], first, taken[place], donors["kind"][place], donors["rows"][place]))
            taken[place] += count
            first += count
            if first == row["rows"]:
                break
        if first < row["rows"]:
            plan.append((row["state_code"], row["kind"], first, 0, None, 0))
    # As whole numbers throughout: with a gap among them, pandas would round them to doubles.
    return pd.DataFrame(plan, columns=[part.split()[0] for part in _PLAN.split(", ")], dtype="object").astype("Int64")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, their number within their kind, from 0."""
    numbered = ordinal(rows, [F.col("kind"), F.xxhash64("record_id", "file_id")])
    starts = numbered.groupBy("kind").agg(F.min("ordinal").alias("start"))
    return numbered.join(starts, "kind").withColumn("place", F.col("ordinal") - F.col("start")).drop("ordinal", "start")


def corrected_survey(spark: SparkSession, survey: DataFrame, output: str, uses: int = 10) -> DataFrame:
    """The survey with wrong and missing answers filled in, stored by state in ``<output>/survey``.

    Filled in are the first of a row's smallest sets of wrong answers and every
    missing answer but the family-planning method. All of them come from one
    donor: a consistent, complete row of the same state and, where these are
    known, the same area and schooling, near in age, whose answers leave the
    row consistent. A donor serves at most ``uses`` rows. ``filled`` names the
    answers filled in and donor_record_id the donor. Where every suitable donor
    has served that often, the answers stay NULL and ``filled`` is empty.

    The work on counts grows with the different ages and codes of a state, not
    with its rows. ``<output>/checked`` keeps the survey as checked.
    """
    rules = answer_rules()
    wrong = smallest_sets("broken", rules)[0]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    checked = survey.withColumn("broken", broken_rules(rules)).withColumn("filled", F.array_sort(F.array_union(wrong, missing)))
    emptied = {c: F.when(~F.array_contains("filled", c), F.col(c)) for c in ANSWERS}
    checked.withColumns(emptied).drop("broken").write.parquet(f"{output}/checked")
    checked = spark.read.parquet(f"{output}/checked").withColumn("kind", _kind())
    donors, rows = checked.where(F.size("filled") == 0), checked.where(F.size("filled") > 0)

    counts = checked.groupBy("state_code", "kind", *_KIND, (F.size("filled") == 0).alias("donor")).agg(
        F.count("*").alias("rows")
    )

    def deal(state: pd.DataFrame) -> pd.DataFrame:
        return _deal(state.astype({c: float for c in _KIND}), uses)

    plan = counts.groupBy("state_code").applyInPandas(deal, _PLAN)
    parts = F.array_sort(F.collect_list(F.struct("first", "slot", "donor_kind", "donors"))).alias("parts")
    plan = plan.groupBy(F.col("row_kind").alias("kind")).agg(parts)
    dealt = (
        _numbered(rows)
        .join(plan, "kind")
        .withColumn("part", F.element_at(F.filter("parts", lambda part: part["first"] <= F.col("place")), -1))
        .withColumn("donor_kind", F.col("part.donor_kind"))
        # Neighbouring slots fall on different donors, so uses spread evenly.
        .withColumn("donor_place", F.try_mod(F.col("part.slot") + F.col("place") - F.col("part.first"), F.col("part.donors")))
        .drop("kind", "place", "parts", "part")
    )
    given = _numbered(donors.select("kind", "file_id", "record_id", *ANSWERS)).select(
        F.col("kind").alias("donor_kind"),
        F.col("place").alias("donor_place"),
        F.col("record_id").alias("donor_record_id"),
        *[F.col(c).alias(f"donor_{c}") for c in ANSWERS],
    )
    filled = dealt.join(given, ["donor_kind", "donor_place"], "left")
    filled = filled.withColumns(
        {c: F.when(F.array_contains("filled", c), F.col(f"donor_{c}")).otherwise(F.col(c)) for c in ANSWERS}
    ).withColumn("filled", F.when(F.col("donor_record_id").isNotNull(), F.col("filled")).otherwise(F.array()))
    columns = [*INGEST_COLUMNS, "filled", "donor_record_id"]
    whole = donors.withColumn("donor_record_id", F.lit(None).cast("bigint"))
    write_survey_table(whole.select(*columns).unionByName(filled.select(*columns)), f"{output}/survey")
    schema = f"{INGEST_SCHEMA}, filled array<string>, donor_record_id bigint"
    return spark.read.schema(schema).parquet(f"{output}/survey").select(*columns)


# --- entry points over a tables folder ------------------------------------------


def run_answers_to_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to correct over a tables folder."""
    return answers_to_correct(ingest_tables(spark, tables_dir))


def run_corrected_survey(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Correct the survey of a tables folder, store it by state and return it."""
    return corrected_survey(spark, ingest_tables(spark, tables_dir), output or fresh_folder(spark, "corrected_survey"))
