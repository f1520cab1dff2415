"""The survey's analyses over the typed survey table.

Each analysis is declared once as a small spec. A report over any set of
analyses and any grouping makes **one pass** over the data: every row emits
one fact per analysis it takes part in (analysis, code, measure), and a single
aggregation groups the facts by the grouping columns, analysis and code. The
remaining work (zero-filling fixed codebooks, shares, labels) runs on the
aggregated rows, whose number is bounded by groups x codes, not by the data.

Three kinds of analysis exist:

* ``domain``: counts over a fixed codebook. Every group with at least one row
  gets one row per codebook code, 0 when none match; other codes and NULL are
  not counted. share = n / the group's codebook total, NULL when it is 0.
* ``observed``: counts per observed non-NULL code, with share of the group.
* ``mean``: count and plain mean of a measure per code; rows whose measure is
  NULL or 0 are left out; a NULL code is a group of its own unless the spec
  drops it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matrika.codebooks import (
    CONCEPTION_LABELS,
    FP_METHOD_LABELS,
    ILLNESS_LABELS,
    TRADITIONAL_METHODS,
    WILLINGNESS_LABELS,
)
from matrika.functions.labels import decode
from matrika.functions.parsing import age_band, area
from matrika.plans.ingest import ingest_tables


@dataclass(frozen=True)
class Analysis:
    """One analysis: which code it groups, what it measures and how it labels."""

    name: str
    kind: str
    code_column: str
    labels: Mapping[int, str] | None = None
    measure_column: str | None = None
    drop_zero_code: bool = False

    def fact(self, key: int) -> Column:
        """The fact one row contributes under ``key``, or NULL when it takes no part."""
        code = F.col(self.code_column)
        value = F.lit(None).cast("double")
        if self.kind == "domain":
            code = F.when(code.isin(list(self.labels)), code)
            keep = F.lit(True)
        elif self.kind == "observed":
            keep = code.isNotNull()
        else:
            value = F.col(self.measure_column).cast("double")
            keep = value.isNotNull() & (value != 0)
            if self.drop_zero_code:
                keep = keep & code.isNotNull() & (code != 0)
        fact = F.struct(
            F.lit(key).alias("analysis"),
            code.cast("int").alias("code"),
            value.alias("value"),
        )
        return F.when(keep, fact)


CONCEPTION = Analysis("conception_distribution", "domain", "ever_conceived", CONCEPTION_LABELS)
ILLNESS = Analysis("illness_distribution", "domain", "illness_type", ILLNESS_LABELS)
OCCUPATION_AGE = Analysis(
    "conception_age_by_occupation",
    "mean",
    "occupation_status",
    measure_column="age_at_first_conception",
)
QUALIFICATION_AGE = Analysis(
    "conception_age_by_qualification",
    "mean",
    "highest_qualification",
    measure_column="age_at_first_conception",
)
FAMILY_PLANNING = Analysis(
    "family_planning_distribution", "observed", "fp_method_used", FP_METHOD_LABELS
)
WILLINGNESS_AGE = Analysis(
    "mean_age_by_willingness",
    "mean",
    "willing_to_get_pregnant",
    WILLINGNESS_LABELS,
    measure_column="age",
    drop_zero_code=True,
)
WILLINGNESS_SHARE = Analysis(
    "willingness_distribution", "domain", "willing_to_get_pregnant", WILLINGNESS_LABELS
)

# The five analyses of the original per-state report, in report order.
STATE_REPORT_ANALYSES: tuple[Analysis, ...] = (
    CONCEPTION,
    ILLNESS,
    OCCUPATION_AGE,
    QUALIFICATION_AGE,
    FAMILY_PLANNING,
)

REPORT_COLUMNS: tuple[str, ...] = ("code", "label", "n", "share", "mean_age")


def _label(analyses: Sequence[Analysis]) -> Column:
    label = F.lit(None).cast("string")
    for a in analyses:
        if a.labels:
            label = F.when(F.col("analysis") == a.name, decode("code", a.labels)).otherwise(label)
    return label


def facts(df: DataFrame, analyses: Sequence[Analysis], by: Sequence[str]) -> DataFrame:
    """One row per (input row, analysis it takes part in): by..., analysis, code, value.

    ``analysis`` is the analysis's position in ``analyses``; integer keys hash
    faster than names. Rows emit a NULL fact for analyses they take no part
    in; ``inline`` turns it into a NULL row that the filter drops, which keeps
    the whole step inside generated code.
    """
    array = F.array(*[a.fact(i) for i, a in enumerate(analyses)])
    return df.select(*by, F.inline(array)).where(F.col("analysis").isNotNull())


def partial_facts(df: DataFrame, analyses: Sequence[Analysis], by: Sequence[str]) -> DataFrame:
    """Mergeable per-group aggregates of the facts: n, value_sum, value_count.

    Partials of disjoint row sets add up; :func:`finish_partials` turns summed
    partials into a report.
    """
    return (
        facts(df, analyses, by)
        .groupBy(*by, "analysis", "code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("value").alias("value_sum"),
            F.count("value").alias("value_count"),
        )
    )


def finish_partials(
    partials: DataFrame, analyses: Sequence[Analysis], by: Sequence[str]
) -> DataFrame:
    """A report from partials (analysis as position), summed over everything but ``by``."""
    names = F.array(*[F.lit(a.name) for a in analyses])
    agg = (
        partials.groupBy(*by, "analysis", "code")
        .agg(
            F.sum("n").alias("n"),
            F.sum("value_sum").alias("value_sum"),
            F.sum("value_count").alias("value_count"),
        )
        .select(
            *by,
            F.element_at(names, F.col("analysis") + 1).alias("analysis"),
            "code",
            F.col("n").cast("bigint").alias("n"),
            (F.col("value_sum") / F.col("value_count")).alias("mean_age"),
        )
    )
    return _finish(agg, analyses, list(by))


def aggregate_facts(
    df: DataFrame, analyses: Sequence[Analysis], by: Sequence[str]
) -> DataFrame:
    """The single aggregation: by..., analysis (name), code, n, mean of the measure.

    value_total is the exact sum of the measures. Unlike the mean it does not
    depend on the order of summation: groups of one size have the same mean
    exactly if they have the same total. Values that no decimal of 12 digits
    before the point holds are told apart by the sum of their hashes.
    """
    names = F.array(*[F.lit(a.name) for a in analyses])
    exact = F.col("value").try_cast("decimal(28,16)")
    other = F.col("value").isNotNull() & exact.isNull()
    return (
        facts(df, analyses, by)
        .groupBy(*by, "analysis", "code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean_age"),
            F.struct(F.sum(exact).alias("sum"), F.sum(F.when(other, F.xxhash64("value").cast("decimal(28,0)"))).alias("others")).alias("value_total"),
        )
        .withColumn("analysis", F.element_at(names, F.col("analysis") + 1))
    )


def _finish(
    agg: DataFrame, analyses: Sequence[Analysis], by: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill, shares and labels on the aggregated rows, in one pipeline.

    A window over each (group, analysis) gathers the domain codes present and
    the group's total; the first row of a domain group also emits the codebook
    codes the group lacks, with n = 0. The gathered codes are limited to the
    codebook, so each window holds at most a codebook's worth of codes.
    """
    domains = [a for a in analyses if a.kind == "domain"]
    domain_names = [a.name for a in domains]
    is_domain = F.col("analysis").isin(domain_names) if domains else F.lit(False)
    codebook = F.lit(None).cast("array<int>")
    for a in domains:
        codebook = F.when(
            F.col("analysis") == a.name, F.array(*[F.lit(c) for c in a.labels])
        ).otherwise(codebook)
    means = [a.name for a in analyses if a.kind == "mean"]
    is_mean = F.col("analysis").isin(means) if means else F.lit(False)

    group = (
        Window.partitionBy(*by, "analysis")
        .orderBy(F.col("code").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    first = Window.partitionBy(*by, "analysis").orderBy(F.col("code").asc_nulls_first())
    present = F.collect_set(F.when(is_domain, F.col("code"))).over(group)
    total = F.sum(F.when(F.col("code").isNotNull(), F.col("n"))).over(group)
    rank = F.row_number().over(first)

    own = F.when(is_domain & F.col("code").isNull(), F.array().cast("array<struct<code:int,n:bigint>>"))
    own = own.otherwise(F.array(F.struct(F.col("code"), F.col("n").cast("bigint").alias("n"))))
    missing = F.array_except(codebook, F.col("_present"))
    fill = F.when(
        is_domain & (F.col("_rank") == 1),
        F.transform(missing, lambda c: F.struct(c.alias("code"), F.lit(0).cast("bigint").alias("n"))),
    ).otherwise(F.array().cast("array<struct<code:int,n:bigint>>"))

    out = (
        agg.select(
            *by,
            "analysis",
            "code",
            "n",
            "mean_age",
            *keep,
            present.alias("_present"),
            total.alias("_total"),
            rank.alias("_rank"),
        )
        .select(
            *by,
            "analysis",
            "mean_age",
            *keep,
            "_total",
            F.inline(F.concat(own, fill)),
        )
    )
    share = F.when(~is_mean & (F.col("_total") > 0), F.col("n") / F.col("_total"))
    return out.select(
        "analysis",
        *by,
        "code",
        _label(analyses).alias("label"),
        F.col("n").cast("bigint").alias("n"),
        share.cast("double").alias("share"),
        F.when(is_mean, F.col("mean_age")).cast("double").alias("mean_age"),
        *keep,
    )


def report(
    df: DataFrame,
    analyses: Sequence[Analysis] = STATE_REPORT_ANALYSES,
    by: Sequence[str] = ("state",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Several analyses in one pass, as one long table.

    Columns: analysis, by..., code, label, n, share, mean_age; share is NULL
    for mean analyses and mean_age NULL for counts. ``keep`` may name value_total
    (see :func:`aggregate_facts`), meaningful for mean analyses.
    """
    by = list(by)
    return _finish(aggregate_facts(df, analyses, by), analyses, by, keep)


def single(df: DataFrame, analysis: Analysis, by: Sequence[str]) -> DataFrame:
    """One analysis with the columns it defines: by..., code, [label], n, share or mean_age."""
    out = report(df, [analysis], by)
    cols = [*by, "code"]
    if analysis.labels:
        cols.append("label")
    cols.append("n")
    cols.append("mean_age" if analysis.kind == "mean" else "share")
    return out.select(*cols)


def conception_distribution(df: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Women who have conceived (code 1) and never conceived (code 2), with shares."""
    return single(df, CONCEPTION, by)


def illness_distribution(df: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Women per illness type 0 to 9, 'No Illness' included, with shares."""
    return single(df, ILLNESS, by)


def conception_age_by_occupation(df: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Mean non-zero age at first conception per occupation code."""
    return single(df, OCCUPATION_AGE, by)


def conception_age_by_qualification(df: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Mean non-zero age at first conception per highest-qualification code."""
    return single(df, QUALIFICATION_AGE, by)


def family_planning_distribution(df: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Women per observed family-planning method, with shares and codebook labels."""
    return single(df, FAMILY_PLANNING, by)


def mean_age_by_willingness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean non-zero age per non-zero willingness code."""
    return single(df, WILLINGNESS_AGE, by)


def valid_conception_age(df: DataFrame) -> DataFrame:
    """Rows whose age at first conception is neither NULL nor 0."""
    afc = F.col("age_at_first_conception")
    return df.where(afc.isNotNull() & (afc != 0))


def conception_age_by_occupation_qualification(
    df: DataFrame, by: Sequence[str] = ("state",)
) -> DataFrame:
    """Mean age at first conception per occupation and qualification combination."""
    return (
        valid_conception_age(df)
        .groupBy(
            *by,
            F.col("occupation_status").alias("occupation_code"),
            F.col("highest_qualification").alias("qualification_code"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("age_at_first_conception").alias("mean_age"),
        )
    )


def conception_age_quantiles(
    df: DataFrame, by: Sequence[str] = ("state",), accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of age at first conception per occupation code.

    Spark's mergeable quantile summaries keep the rank error within
    1 / ``accuracy`` of the group size, aggregated map-side like any sum.
    """
    afc = F.col("age_at_first_conception")
    q = F.percentile_approx(afc, [0.25, 0.5, 0.75], accuracy)
    return (
        valid_conception_age(df)
        .groupBy(*by, F.col("occupation_status").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            *by,
            "code",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("p75"),
        )
    )


def traditional_method_share(df: DataFrame, by: Sequence[str] = ("state", "area")) -> DataFrame:
    """Among users of a listed method (1 to 13), how many use a traditional one (9 to 13)."""
    fp = F.col("fp_method_used")
    users = df.where(fp.between(1, 13))
    return (
        users.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(fp.isin(list(TRADITIONAL_METHODS))).alias("traditional"),
        )
        .withColumn("traditional_share", F.col("traditional") / F.col("users"))
    )


def willingness_by_age_band(df: DataFrame) -> DataFrame:
    """Willingness codes 1 to 4 within each five-year age band, with shares."""
    w = F.col("willing_to_get_pregnant")
    rows = df.where(w.between(1, 4) & F.col("age").isNotNull()).withColumn(
        "age_band", age_band("age")
    )
    return single(rows, WILLINGNESS_SHARE, ["age_band"])


# --- entry points over a tables folder ------------------------------------------
#
# Each reads the raw tables of one folder, builds the typed survey table and
# runs one analysis over it.


def _survey(spark, tables_dir: str) -> DataFrame:
    return ingest_tables(spark, tables_dir)


def run_conception_distribution(spark, tables_dir: str) -> DataFrame:
    """Conceived versus never conceived, per state."""
    return conception_distribution(_survey(spark, tables_dir))


def run_illness_distribution(spark, tables_dir: str) -> DataFrame:
    """Illness types 0 to 9, per state."""
    return illness_distribution(_survey(spark, tables_dir))


def run_conception_age_by_occupation(spark, tables_dir: str) -> DataFrame:
    """Mean age at first conception per occupation code, per state."""
    return conception_age_by_occupation(_survey(spark, tables_dir))


def run_conception_age_by_qualification(spark, tables_dir: str) -> DataFrame:
    """Mean age at first conception per qualification code, per state."""
    return conception_age_by_qualification(_survey(spark, tables_dir))


def run_family_planning_distribution(spark, tables_dir: str) -> DataFrame:
    """Family-planning methods in use, per state."""
    return family_planning_distribution(_survey(spark, tables_dir))


def run_willingness_by_state(spark, tables_dir: str) -> DataFrame:
    """Mean age by willingness code, per state."""
    return mean_age_by_willingness(_survey(spark, tables_dir), ["state"])


def run_conception_distribution_all_states(spark, tables_dir: str) -> DataFrame:
    """Conceived versus never conceived across all report states."""
    return conception_distribution(_survey(spark, tables_dir), [])


def run_illness_distribution_all_states(spark, tables_dir: str) -> DataFrame:
    """Illness types 0 to 9 across all report states."""
    return illness_distribution(_survey(spark, tables_dir), [])


def run_conception_age_by_occupation_all_states(spark, tables_dir: str) -> DataFrame:
    """Mean age at first conception per occupation code across all report states."""
    return conception_age_by_occupation(_survey(spark, tables_dir), [])


def run_conception_age_by_qualification_all_states(spark, tables_dir: str) -> DataFrame:
    """Mean age at first conception per qualification code across all report states."""
    return conception_age_by_qualification(_survey(spark, tables_dir), [])


def run_family_planning_distribution_all_states(spark, tables_dir: str) -> DataFrame:
    """Family-planning methods in use across all report states."""
    return family_planning_distribution(_survey(spark, tables_dir), [])


def run_conception_age_by_occupation_qualification(spark, tables_dir: str) -> DataFrame:
    """Mean age at first conception per occupation and qualification, per state."""
    return conception_age_by_occupation_qualification(_survey(spark, tables_dir))


def run_traditional_method_share_by_area(spark, tables_dir: str) -> DataFrame:
    """Share of traditional family-planning methods per state and area."""
    survey = _survey(spark, tables_dir).withColumn("area", area("rural"))
    return traditional_method_share(survey, ["state", "area"])


def run_willingness_by_age_band(spark, tables_dir: str) -> DataFrame:
    """Willingness codes within five-year age bands across all report states."""
    return willingness_by_age_band(_survey(spark, tables_dir))
