"""How social factors go with outcomes: association tests and a life table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.plans.ingest import ingest_tables

# Codes that count; None stands for any code.
FACTORS = {"state_code": None, "rural": (1, 2), "occupation_status": None, "highest_qualification": None}
OUTCOMES = {
    "ever_conceived": (1, 2),
    "illness_type": (0, 9),
    "fp_method_used": (1, 13),
    "willing_to_get_pregnant": (1, 4),
}


def chi_square_tail(value: float | None, degrees: int) -> float | None:
    """The chi-square distribution's probability of a value at least as large."""
    if value is None or degrees < 1:
        return None
    half = max(value, 0.0) / 2
    # Each two degrees of freedom add one term to the tail of one or two degrees.
    tail, power = (math.erfc(math.sqrt(half)), 0.5) if degrees % 2 else (0.0, 0.0)
    while half > 0 and power < degrees / 2:
        tail += math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        power += 1
    return min(1.0, tail) if half > 0 else 1.0


def _counted(column: str, codes: tuple[int, int] | None) -> Column:
    value = F.col(column)
    return value if codes is None else F.when(value.between(*codes), value)


def factor_associations(survey: DataFrame) -> DataFrame:
    """Pearson's chi-square, Cramer's V and p value for every factor and outcome.

    One aggregation counts all pairs of codes; the statistics are computed on
    these counts. A pair with fewer than two codes on a side has no statistic.
    """
    pairs = [(f, o) for f in FACTORS for o in OUTCOMES]
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("pair"),
                _counted(f, FACTORS[f]).alias("row"),
                _counted(o, OUTCOMES[o]).alias("column"),
            )
            for i, (f, o) in enumerate(pairs)
        ]
    )
    counts = survey.select(F.inline(cells)).na.drop().groupBy("pair", "row", "column").agg(F.count("*").alias("n"))
    rows = F.sum("n").over(Window.partitionBy("pair", "row"))
    columns = F.sum("n").over(Window.partitionBy("pair", "column"))
    summed = (
        # Divided first: products of counts can pass 64 bits.
        counts.withColumn("part", (F.col("n") / rows) * (F.col("n") / columns))
        .groupBy("pair")
        .agg(
            F.sum("n").alias("n"),
            F.sum("part").alias("parts"),
            F.countDistinct("row").alias("rows"),
            F.countDistinct("column").alias("columns"),
        )
    )
    names = survey.sparkSession.createDataFrame(
        [(i, f, o) for i, (f, o) in enumerate(pairs)], "pair int, factor string, outcome string"
    )
    tested = (F.col("rows") > 1) & (F.col("columns") > 1)
    # Rounding can leave a sum of parts just below its least value, 1.
    chi = F.when(tested, F.greatest(F.col("n") * (F.col("parts") - 1), F.lit(0.0)))
    smaller = F.least("rows", "columns") - 1
    tail = F.udf(chi_square_tail, "double", useArrow=False)
    return (
        names.join(summed, "pair", "left")
        .withColumn("chi_square", chi)
        .withColumn(
            "degrees_of_freedom",
            F.when(tested, (F.col("rows") - 1) * (F.col("columns") - 1)).otherwise(0).cast("int"),
        )
        .select(
            "factor",
            "outcome",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "chi_square",
            "degrees_of_freedom",
            F.when(tested, F.least(F.sqrt(F.col("chi_square") / (F.col("n") * smaller)), F.lit(1.0))).alias("cramers_v"),
            tail("chi_square", "degrees_of_freedom").alias("p_value"),
        )
    )


def first_conception_ages(survey: DataFrame) -> DataFrame:
    """``survey`` with ``age`` at first conception (event true), or up to which a woman has not conceived.

    Rows that tell neither have a NULL age.
    """
    conceived = (F.col("ever_conceived") == 1) & (F.col("age_at_first_conception") != 0)
    followed = (F.col("ever_conceived") == 2) & (F.col("age") != 0)
    age = F.when(conceived, F.col("age_at_first_conception")).when(followed, F.col("age"))
    return survey.withColumns({"event": conceived, "age": age})


def first_conception_life_table(survey: DataFrame) -> DataFrame:
    """Per state and qualification, the share of women who have not conceived by each age.

    Women who never conceived count as at risk up to their age, so they delay
    the curve instead of being left out. One row per age at which a woman of
    the group first conceived.
    """
    group = ["state", "qualification_code"]
    ages = (
        first_conception_ages(survey.withColumnRenamed("highest_qualification", "qualification_code"))
        .where("age is not null")
        .groupBy(*group, "age")
        .agg(F.count_if("event").alias("conceived"), F.count("*").alias("women"))
    )
    later = Window.partitionBy(*group).orderBy(F.desc("age"))
    until = Window.partitionBy(*group).orderBy("age")
    return (
        ages.withColumn("at_risk", F.sum("women").over(later))
        .where("conceived > 0")
        .withColumn("not_conceived_share", F.product(1 - F.col("conceived") / F.col("at_risk")).over(until))
        .select(*group, "age", "conceived", "at_risk", "not_conceived_share")
    )


def run_factor_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association tests over a tables folder."""
    return factor_associations(ingest_tables(spark, tables_dir))


def run_first_conception_life_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The life table of first conception over a tables folder."""
    return first_conception_life_table(ingest_tables(spark, tables_dir))
