"""Report jobs: the per-state report and its breakdowns, snapshots and refreshes.

Every report runs the analyses in one pass over the survey rows (see
``matrika.plans.analyses``). Reports are small — bounded by states x codes —
so they are stored as one result set per analysis and state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import REPORT_STATES
from matrika.functions.parsing import area, is_report_state
from matrika.plans.analyses import STATE_REPORT_ANALYSES, report
from matrika.plans.ingest import catalog_as_of, file_catalog, survey_ingest, typed
from matrika.session import fresh_folder
from matrika.sources.tables import district_codes, stored_table, survey_files, woman_records

STATE_REPORT_COLUMNS: tuple[str, ...] = (
    "analysis",
    "state",
    "code",
    "label",
    "n",
    "share",
    "mean_age",
)


def state_report(survey: DataFrame) -> DataFrame:
    """The five per-state analyses as one long table, in one pass over the survey."""
    return report(survey, STATE_REPORT_ANALYSES, ["state"]).select(*STATE_REPORT_COLUMNS)


def district_report(survey: DataFrame, districts: DataFrame) -> DataFrame:
    """The five analyses per state and district, with district names.

    A NULL district is a group of its own. The name lookup runs on the
    aggregated rows, so the district table never meets the survey rows.
    """
    out = report(survey, STATE_REPORT_ANALYSES, ["state", "district_code"])
    names = districts.select("district_code", "district_name")
    return out.join(names, "district_code", "left").select(
        "analysis",
        "state",
        "district_code",
        "district_name",
        "code",
        "label",
        "n",
        "share",
        "mean_age",
    )


def state_area_report(survey: DataFrame) -> DataFrame:
    """The five analyses per state and area ('rural', 'urban' or NULL)."""
    with_area = survey.withColumn("area", area("rural"))
    return report(with_area, STATE_REPORT_ANALYSES, ["state", "area"]).select(
        "analysis", "state", "area", "code", "label", "n", "share", "mean_age"
    )


def state_report_as_of(records: DataFrame, files: DataFrame, as_of) -> DataFrame:
    """The state report over the files delivered by ``as_of`` only.

    A file counts as superseded only when a file delivered by then replaces it.
    """
    catalog = catalog_as_of(file_catalog(files), as_of)
    survey = survey_ingest(records, files, catalog)
    return state_report(survey).select(
        F.lit(as_of).cast("timestamp").alias("as_of"), *STATE_REPORT_COLUMNS
    )


def _snapshot_survey(records: DataFrame, files: DataFrame, times: Sequence) -> DataFrame:
    """Survey rows tagged with every snapshot (index into ``times``) they belong to.

    A row enters snapshot i when its file was delivered by times[i] and no file
    delivered by then replaces it. One pass over the lines serves all snapshots.
    """
    catalog = file_catalog(files)
    tags = []
    for i, t in enumerate(times):
        cut = F.lit(t).cast("timestamp")
        alive = (F.col("delivered_at") <= cut) & (
            F.col("superseded_at").isNull() | (F.col("superseded_at") > cut)
        )
        tags.append(F.when(alive, F.lit(i)))
    snapshots = F.filter(F.array(*tags), lambda x: x.isNotNull())
    admitted = catalog.where(is_report_state("state_code")).select(
        "file_id", "state_code", snapshots.alias("snapshots")
    ).where(F.size("snapshots") > 0)
    joined = records.join(admitted, "file_id", "inner")
    return typed(joined.withColumn("snapshot", F.explode("snapshots")), keep=("snapshot",))


def state_report_changes(records: DataFrame, files: DataFrame, t1, t2) -> DataFrame:
    """How the state report moved between ``t1`` and ``t2``.

    Both snapshots come from one pass: each line is counted once per snapshot
    it belongs to. Keys present in one snapshot only, or whose n, share or
    mean_age differ (NULLs equal), give one row each.
    """
    tagged = _snapshot_survey(records, files, [t1, t2])
    both = report(tagged, STATE_REPORT_ANALYSES, ["snapshot", "state"], keep=["value_total"])
    key = ["analysis", "state", "code"]
    before = both.where(F.col("snapshot") == 0).select(
        *key,
        F.col("n").alias("n_before"),
        F.col("share").alias("share_before"),
        F.col("mean_age").alias("mean_age_before"),
        F.col("value_total").alias("_total_before"),
        F.lit(True).alias("_in_before"),
    )
    after = both.where(F.col("snapshot") == 1).select(
        *[F.col(k).alias(f"_{k}") for k in key],
        F.col("n").alias("n_after"),
        F.col("share").alias("share_after"),
        F.col("mean_age").alias("mean_age_after"),
        F.col("value_total").alias("_total_after"),
        F.lit(True).alias("_in_after"),
    )
    on = [before[k].eqNullSafe(after[f"_{k}"]) for k in key]
    joined = before.join(after, on, "full_outer")
    differs = (
        joined["_in_before"].isNull()
        | joined["_in_after"].isNull()
        | ~F.col("n_before").eqNullSafe(F.col("n_after"))
        | ~F.col("share_before").eqNullSafe(F.col("share_after"))
        # Equal counts and totals mean equal means, which may still differ in the last digit.
        | (F.col("mean_age_before").isNotNull() & ~F.col("_total_before").eqNullSafe(F.col("_total_after")))
    )
    return joined.where(differs).select(
        *[F.when(F.col("_in_before"), F.col(k)).otherwise(F.col(f"_{k}")).alias(k) for k in key],
        "n_before",
        "n_after",
        "share_before",
        "share_after",
        "mean_age_before",
        "mean_age_after",
    )


def write_report(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a report as one result set per analysis, and per state where it has one."""
    parts = [c for c in ("analysis", "state") if c in result.columns]
    result.write.mode(mode).partitionBy(*parts).parquet(path)


def read_report(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a stored report back with its columns in the given order."""
    types = {"analysis": "string", "state": "string", "label": "string", "code": "int", "n": "bigint"}
    types |= {"sample_size": "bigint", "share": "double", "mean_age": "double"}
    return spark.read.schema(", ".join(f"{c} {types[c]}" for c in columns)).parquet(path).select(*columns)


# --- a stored report refreshed state by state ---------------------------------
#
# The store keeps numbered versions, each a complete report written once under
# ``<store>/results/attempt=<id>`` and then entered in the small table
# ``<store>/versions``. A refresh writes the next version from the newest one:
# result sets of unlisted states are copied, listed states are recomputed. Only
# entered versions are read, so a refresh that stops midway changes nothing,
# and a version without rows is one like any other.

_VERSIONS = "version bigint, attempt string"
_STORED_REPORT = (
    "analysis string, state string, code int, label string, n bigint, share double, mean_age double, attempt string"
)


def _latest(spark: SparkSession, store: str):
    return stored_table(spark, f"{store}/versions", _VERSIONS).orderBy(F.desc("version")).first()


def read_report_store(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of a stored report; empty while there is none."""
    latest = _latest(spark, store)
    rows = stored_table(spark, f"{store}/results", _STORED_REPORT)
    return rows.where(F.col("attempt") == (latest.attempt if latest else "")).select(*STATE_REPORT_COLUMNS)


def store_report_version(spark: SparkSession, result: DataFrame, store: str) -> None:
    """Write a complete report as the newest version of the store."""
    latest, attempt = _latest(spark, store), uuid.uuid4().hex
    write_report(result, f"{store}/results/attempt={attempt}")
    entry = spark.createDataFrame([(latest.version + 1 if latest else 1, attempt)], _VERSIONS)
    entry.coalesce(1).write.mode("append").parquet(f"{store}/versions")


def refresh_state_results(
    spark: SparkSession, survey: DataFrame, states: Sequence[str], store: str
) -> DataFrame:
    """Recompute the report of the listed states and store it as a new version.

    Returns the recomputed rows. Other states' stored results carry over
    unchanged; a listed state without rows no longer appears. The survey is
    filtered by state before the report, so only the listed states' files are
    read.
    """
    states = list(states)
    fresh = state_report(survey.where(F.col("state").isin(states)))
    others = read_report_store(spark, store).where(~F.col("state").isin(states))
    store_report_version(spark, others.unionByName(fresh), store)
    return read_report_store(spark, store).where(F.col("state").isin(states))


# --- entry points over a tables folder ------------------------------------------


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_ingest(woman_records(spark, tables_dir), survey_files(spark, tables_dir))


def run_state_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compute the state report, store it per analysis and state, return the stored rows."""
    output = output or fresh_folder(spark, "state_report")
    write_report(state_report(_survey(spark, tables_dir)), output)
    return read_report(spark, output, STATE_REPORT_COLUMNS)


def run_district_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district breakdown of the state report over a tables folder."""
    return district_report(_survey(spark, tables_dir), district_codes(spark, tables_dir))


def run_state_area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rural/urban breakdown of the state report over a tables folder."""
    return state_area_report(_survey(spark, tables_dir))


def delivery_midpoint(files: DataFrame):
    """The delivery time halfway through the manifest's delivery period."""
    row = files.agg(F.min("delivered_at").alias("lo"), F.max("delivered_at").alias("hi")).first()
    return row.lo + (row.hi - row.lo) / 2


def run_state_report_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The state report as of a time (default: halfway through the deliveries)."""
    records, files = woman_records(spark, tables_dir), survey_files(spark, tables_dir)
    as_of = as_of if as_of is not None else delivery_midpoint(files)
    return state_report_as_of(records, files, as_of)


def run_state_report_changes(spark: SparkSession, tables_dir: str, t1=None, t2=None) -> DataFrame:
    """Report changes between two times (default: halfway point and last delivery)."""
    records, files = woman_records(spark, tables_dir), survey_files(spark, tables_dir)
    if t1 is None:
        t1 = delivery_midpoint(files)
    if t2 is None:
        t2 = files.agg(F.max("delivered_at")).first()[0]
    return state_report_changes(records, files, t1, t2)


def run_refresh_state_results(
    spark: SparkSession, tables_dir: str, states: Sequence[str] | None = None, store: str | None = None
) -> DataFrame:
    """Refresh listed states (default: all report states) in a report store.

    Without a store, a new one is first filled with the report as it stood
    halfway through the deliveries, so the refresh replaces older results.
    """
    records, files = woman_records(spark, tables_dir), survey_files(spark, tables_dir)
    if store is None:
        store = fresh_folder(spark, "report_store")
        earlier = state_report_as_of(records, files, delivery_midpoint(files))
        store_report_version(spark, earlier.drop("as_of"), store)
    states = list(states) if states is not None else list(REPORT_STATES.values())
    return refresh_state_results(spark, survey_ingest(records, files), states, store)
