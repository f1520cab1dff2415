"""Models of the survey answers, trained with Spark MLlib.

* The willingness classifier predicts the stated willingness to become
  pregnant (codes 1 to 4) from age, state, area, occupation and
  qualification, and reports its accuracy on held-out rows against the
  majority-class baseline.
* The first-conception-age model is a linear regression of age at first
  conception on occupation, qualification, state and area (one-hot, first
  level of each as reference), with each coefficient's standard error,
  t value and p value.

Both fit with distributed aggregations (MLlib's tree aggregates); only
model-sized vectors reach the driver. The few columns a model uses are
checkpointed first, so its many passes don't parse the survey again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import WILLINGNESS_LABELS
from matrika.functions.labels import decode
from matrika.functions.parsing import area
from matrika.plans.ingest import survey_ingest
from matrika.session import checkpoint_root
from matrika.sources.tables import survey_files, woman_records

FACTORS: tuple[str, ...] = ("state", "area", "occupation_status", "highest_qualification")


def _factor_columns(df: DataFrame) -> DataFrame:
    """Factors as text levels; a missing answer is a level of its own."""
    return df.withColumn("area", area("rural")).select(
        "*",
        *[F.coalesce(F.col(f).cast("string"), F.lit("missing")).alias(f"{f}_level") for f in FACTORS],
    )


def _features(df: DataFrame, *columns: str) -> DataFrame:
    """The factor levels and ``columns``, checkpointed in the session's shared folder."""
    checkpoint_root(df.sparkSession)
    return df.select(*columns, *[f"{f}_level" for f in FACTORS]).checkpoint(eager=True)


def _counted(rows: DataFrame) -> DataFrame:
    """Equal rows as one, with their number ``n``; checkpointed."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)


def _encoder(
    numeric: list[str], drop_last: bool, unseen: str = "keep", factors=FACTORS,
    order: str = "alphabetAsc",
) -> list:
    levels = [f"{f}_level" for f in factors]
    indexed = [f"{f}_index" for f in factors]
    onehot = [f"{f}_onehot" for f in factors]
    return [
        StringIndexer(inputCols=levels, outputCols=indexed, handleInvalid=unseen,
                      stringOrderType=order),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=drop_last,
                      handleInvalid=unseen),
        VectorAssembler(inputCols=numeric + onehot, outputCol="features"),
    ]


def willingness_classifier(survey: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit the classifier on a random split and evaluate it on the held-out rows.

    Returns one row per measure: accuracy, the majority-class baseline, and
    per willingness code its held-out support, precision and recall.
    Equal rows are trained on and scored as one, weighted by their number, so
    that only the split and the counting grow with the survey.
    """
    w = F.col("willing_to_get_pregnant")
    known = _factor_columns(survey.where(w.between(1, 4) & F.col("age").isNotNull()))
    rows = _features(known.withColumn("label", (w - 1).cast("double")), "age", "label")
    train, test = map(_counted, rows.randomSplit([1 - test_fraction, test_fraction], seed=seed))
    model = Pipeline(
        stages=_encoder(["age"], drop_last=False)
        + [LogisticRegression(family="multinomial", maxIter=50, regParam=0.001, weightCol="n")]
    ).fit(train)
    # At most one row per pair of codes.
    scored = model.transform(test).groupBy("label", "prediction").agg(F.sum("n").alias("n")).checkpoint(eager=True)

    def share(of: Column) -> Column:
        return F.sum(F.when(of, F.col("n")).otherwise(0)) / F.sum("n")

    right = F.col("label") == F.col("prediction")
    overall = scored.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), share(right).alias("accuracy"))
    # The most frequent training label: one scalar.
    majority = train.groupBy("label").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "label").first()[0]
    baseline = scored.agg(share(F.col("label") == F.lit(majority)).alias("baseline"))
    per_class = scored.groupBy("label").agg(F.sum("n").alias("support"), share(right).alias("recall"))
    predicted = scored.groupBy("prediction").agg(share(right).alias("precision")).withColumnRenamed("prediction", "label")
    classes = per_class.join(predicted, "label", "full_outer").select(
        (F.col("label") + 1).cast("int").alias("code"), "support", "precision", "recall"
    )
    measures = classes.select(
        "code",
        decode("code", WILLINGNESS_LABELS).alias("label"),
        F.inline(
            F.array(
                F.struct(F.lit("support").alias("measure"), F.col("support").cast("double").alias("value")),
                F.struct(F.lit("precision").alias("measure"), F.col("precision").alias("value")),
                F.struct(F.lit("recall").alias("measure"), F.col("recall").alias("value")),
            )
        ),
    )
    totals = overall.select(
        F.lit(None).cast("int").alias("code"),
        F.lit(None).cast("string").alias("label"),
        F.inline(
            F.array(
                F.struct(F.lit("held_out_rows").alias("measure"), F.col("n").cast("double").alias("value")),
                F.struct(F.lit("accuracy").alias("measure"), F.col("accuracy").alias("value")),
            )
        ),
    ).unionByName(
        baseline.select(
            F.lit(None).cast("int").alias("code"),
            F.lit(None).cast("string").alias("label"),
            F.lit("majority_baseline").alias("measure"),
            F.col("baseline").alias("value"),
        )
    )
    return totals.unionByName(measures)


def first_conception_age_model(survey: DataFrame) -> DataFrame:
    """Linear effects of the factors on age at first conception, with significance.

    Rows whose age at first conception is NULL or 0 are left out, as in the
    mean analyses. Each factor level is compared with the factor's first
    level (the reference, dropped from the design). Returns one row per term.
    """
    afc = F.col("age_at_first_conception")
    known = _factor_columns(survey.where(afc.isNotNull() & (afc != 0)))
    rows = _features(known.withColumn("label", afc.cast("double")), "label")
    # Fitted and applied to the same rows, so no level is unseen; a slot for
    # unseen levels would be all zeros and make the normal equations singular.
    # Levels are indexed in descending order, so the dropped last index is the
    # alphabetically first level: the reference of each factor.
    indexer = _encoder([], drop_last=True, unseen="error", order="alphabetDesc")[0].fit(rows)
    # A factor with one level has no effect to estimate against its reference.
    varying = [f for f, levels in zip(FACTORS, indexer.labelsArray) if len(levels) > 1]
    indexed = indexer.transform(rows)
    design = Pipeline(stages=_encoder([], drop_last=True, unseen="error", factors=varying)[1:]).fit(indexed).transform(indexed)
    regression = LinearRegression(solver="normal", fitIntercept=True, regParam=0.0).fit(design)
    attrs = design.schema["features"].metadata["ml_attr"]["attrs"]
    names = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    terms = [name for _, name in names] + ["intercept"]
    summary = regression.summary
    coefficients = list(regression.coefficients) + [regression.intercept]
    spark = survey.sparkSession
    out = spark.createDataFrame(
        [
            (term, float(c), float(se), float(t), float(p), int(summary.numInstances))
            for term, c, se, t, p in zip(
                terms,
                coefficients,
                summary.coefficientStandardErrors,
                summary.tValues,
                summary.pValues,
            )
        ],
        "term string, coefficient double, std_error double, t_value double, p_value double, rows bigint",
    )
    return out


def run_willingness_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate the willingness classifier over a tables folder."""
    return willingness_classifier(
        survey_ingest(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
    )


def run_first_conception_age_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the first-conception-age regression over a tables folder."""
    return first_conception_age_model(
        survey_ingest(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
    )
