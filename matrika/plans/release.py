"""A version of the survey that can be shared openly.

No woman may stand out by place, age, occupation or schooling: what is shown of
her must be shared by at least k women. Where it is not, one column after the
other is withheld until it is; rows that still stand out are not released.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.functions.parsing import age_band
from matrika.plans.ingest import ingest_tables
from matrika.session import fresh_folder

#: Shown columns in the order in which they are withheld; state and age band always stay.
WITHHELD = ("age", "district_code", "occupation_status", "highest_qualification", "rural")
SHOWN = ("state", "age_band", *WITHHELD)
RELEASED = (*SHOWN, "withheld", "ever_conceived", "age_at_first_conception", "illness_type", "fp_method_used", "willing_to_get_pregnant")


def _shown(level: int) -> Column:
    """What is shown with the first ``level`` columns withheld; equal structs also agree in their NULLs."""
    return F.struct(*[F.lit(None).alias(c) if c in WITHHELD[:level] else F.col(f"shown.{c}").alias(c) for c in SHOWN])


def public_release(spark: SparkSession, survey: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Write the rows that can be shared and return them, with ``withheld`` columns set to NULL.

    ``<output>/by_state`` has one dataset for each state, ``<output>/combined``
    all of them. Each test counts different record numbers among the rows left,
    so repeated lines are one woman. Rows that show the same share the same
    fate, so tests run on what is shown and who shows it, not on whole rows.
    """
    band = F.when(F.col("age").isNotNull(), age_band("age"))
    rest = [c for c in RELEASED if c not in (*SHOWN, "withheld")]
    survey.withColumn("age_band", band).select("record_id", F.struct(*SHOWN).alias("shown"), *rest).write.parquet(f"{output}/rows")
    rows = spark.read.parquet(f"{output}/rows")
    left, fates = rows.select("shown", "record_id").distinct(), None
    for level in range(len(WITHHELD) + 1):
        now = left.select("shown", "record_id", _shown(level).alias("now"))
        women = now.select("now", "record_id").distinct().groupBy("now").agg((F.count("*") >= k).alias("released"))
        now.join(women, "now").select("shown", "record_id", "released").write.parquet(f"{output}/tests/level={level}")
        tested = spark.read.parquet(f"{output}/tests/level={level}")
        passed = tested.where("released").select("shown", F.lit(level).alias("withheld")).distinct()
        fates = passed if fates is None else fates.unionByName(passed)
        left = tested.where("not released").select("shown", "record_id")
    columns = {c: F.when(F.col("withheld") <= i, F.col(f"shown.{c}")) for i, c in enumerate(WITHHELD)}
    released = rows.join(fates, "shown").select("shown.state", "shown.age_band", "withheld", *rest, *[v.alias(c) for c, v in columns.items()])
    released.select(*RELEASED).write.parquet(f"{output}/combined")
    combined = spark.read.parquet(f"{output}/combined")
    combined.write.partitionBy("state").parquet(f"{output}/by_state")
    return combined


def run_public_release(spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 5) -> DataFrame:
    """Make the release from a tables folder."""
    return public_release(spark, ingest_tables(spark, tables_dir), output or fresh_folder(spark, "public_release"), k)
