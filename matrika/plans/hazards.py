"""What hastens or delays first conception: proportional-hazards regression.

Women who have not conceived yet count as followed up to their age. The survey
is aggregated once to the different ages and factor combinations, whose number
does not grow with the rows; every step of the fit then is one aggregation over
that table, and only sums for each age reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.operators.prepare import drop_missing
from matrika.plans.associations import first_conception_ages
from matrika.plans.ingest import ingest_tables
from matrika.session import fresh_folder

FACTORS: tuple[str, ...] = ("state_code", "rural", "occupation_status", "highest_qualification")
#: Effects beyond this are taken to grow without end: the data set no value.
UNBOUNDED = 12.0


def _digamma(x: np.ndarray, order: int) -> np.ndarray:
    """The first (order 0) or second (order 1) logarithmic derivative of the gamma function."""
    total = np.zeros_like(x)
    for _ in range(12):
        total += -1 / x if order == 0 else 1 / x**2
        x = x + 1
    y = 1 / x**2
    if order == 0:
        return total + np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y / 240)))
    return total + 1 / x + y / 2 + y / x * (1 / 6 - y * (1 / 30 - y * (1 / 42 - y / 30)))


def tie_sums(events: int, risk: float, dying: float, one_by_one: int = 1_000_000) -> tuple[float, float, float, float, float, float]:
    """Efron's sums for ``events`` women who conceive at one age.

    With f = 0/events, 1/events, ... and w = 1 / (risk - f * dying), these are
    the sums of -log(w), w, f*w, w^2, f*w^2 and (f*w)^2. Up to ``one_by_one``
    events the terms are added; for more, the same sums follow from the gamma
    function, whose differences would lose digits for few.
    """
    if events <= one_by_one:
        f = np.arange(events) / events
        w = 1 / (risk - f * dying)
        return -np.log(w).sum(), w.sum(), (f * w).sum(), (w * w).sum(), (f * w * w).sum(), (f * f * w * w).sum()
    scale = events / dying
    a = max(scale * risk, float(events))
    ends = np.array([a - events + 1, a + 1])
    one, two = np.diff(_digamma(ends, 0))[0], -np.diff(_digamma(ends, 1))[0]

    def log_gamma(x: float) -> float:
        shift = sum(np.log(x + i) for i in range(12))
        x += 12
        return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift

    logs = log_gamma(ends[1]) - log_gamma(ends[0]) - events * np.log(scale)
    return (
        logs,
        scale * one,
        (a * one - events) / dying,
        scale**2 * two,
        scale * (a * two - one) / dying,
        (a * a * two - 2 * a * one + events) / dying**2,
    )


def _age_sums(table: DataFrame, levels: list[tuple[str, int]], effects: np.ndarray) -> pd.DataFrame:
    """For every age the sums of exp(effect), and of it times the factors, over women leaving and conceiving then."""
    size = len(levels)
    upper = np.triu_indices(size)
    place = {level: i for i, level in enumerate(levels)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.zeros((len(batch), size))
            for factor in FACTORS:
                at = batch[factor].map(lambda code: place.get((factor, code), -1)).to_numpy()
                x[np.flatnonzero(at >= 0), at[at >= 0]] = 1
            risk = np.exp(x @ effects)
            ages, own = np.unique(batch["age"].to_numpy(), return_inverse=True)
            parts = {"age": ages}
            for name in ("women", "conceived"):
                count = batch[name].to_numpy()
                columns = np.column_stack([risk * count, x * (risk * count)[:, None], x[:, upper[0]] * x[:, upper[1]] * (risk * count)[:, None]])
                if name == "conceived":
                    columns = np.column_stack([columns, x * count[:, None], count])
                sums = np.zeros((len(ages), columns.shape[1]))
                np.add.at(sums, own, columns)
                parts[name] = list(sums)
            yield pd.DataFrame(parts)

    sums = table.mapInPandas(run, "age double, women array<double>, conceived array<double>")
    # Partial sums of one age are few: one for each batch.
    return sums.toPandas().groupby("age").agg(lambda x: np.sum(np.stack(x.to_list()), axis=0)).sort_index()


def _likelihood(sums: pd.DataFrame, size: int) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Efron's partial log-likelihood without its linear part, that part's factor sums, gradient and information."""
    upper = np.triu_indices(size)

    def square(packed: np.ndarray) -> np.ndarray:
        full = np.zeros((size, size))
        full[upper] = packed
        return full + np.triu(full, 1).T

    # Women at risk at an age are all who leave then or later.
    at_risk = np.cumsum(np.stack(sums["women"].to_list())[::-1], axis=0)[::-1]
    loss, gradient, information, linear = 0.0, np.zeros(size), np.zeros((size, size)), np.zeros(size)
    for risk, own in zip(at_risk, sums["conceived"]):
        events = int(round(own[-1]))
        if not events:
            continue
        logs, w, fw, ww, fww, ffww = tie_sums(events, risk[0], own[0])
        a, b = risk[1 : size + 1], own[1 : size + 1]
        loss += logs
        linear += own[-1 - size : -1]
        gradient -= w * a - fw * b
        cross = np.outer(a, b)
        information += w * square(risk[size + 1 :]) - fw * square(own[size + 1 : -1 - size])
        information -= ww * np.outer(a, a) - fww * (cross + cross.T) + ffww * np.outer(b, b)
    return loss, linear, gradient + linear, information


def fit_hazards(table: DataFrame, levels: list[tuple[str, int]], turns: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Effects of the levels and their standard errors; NaN where the data determine no value.

    Newton's method with steps that are halved until the likelihood does not fall.
    """
    size = len(levels)
    effects, step = np.zeros(size), np.zeros(size)
    best, information = -np.inf, np.eye(size)
    for _ in range(turns):
        loss, linear, gradient, curvature = _likelihood(_age_sums(table, levels, effects + step), size)
        value = linear @ (effects + step) - loss
        if value < best - 1e-9 * abs(best):
            step = step / 2
            continue
        gain, best, effects, information = value - best, value, effects + step, curvature
        # Directions without information stay where they are.
        step = np.clip(np.linalg.pinv(information, rcond=1e-11, hermitian=True) @ gradient, -2, 2)
        if gain < 1e-12 * abs(best) or np.abs(step).max(initial=0) < 1e-9:
            break
    free = np.abs(effects) < UNBOUNDED
    inner = information[np.ix_(free, free)]
    values, vectors = np.linalg.eigh(inner)
    flat = values < 1e-9 * max(values.max(initial=0), 1e-300)
    errors = np.full(size, np.nan)
    errors[free] = np.sqrt(np.diag(np.linalg.pinv(inner, rcond=1e-11, hermitian=True)).clip(0))
    undetermined = (np.abs(vectors[:, flat]) > 1e-6).any(axis=1)
    errors[np.flatnonzero(free)[undetermined]] = np.nan
    return np.where(np.isnan(errors), np.nan, effects), errors


def first_conception_hazards(survey: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """How each factor's codes hasten or delay first conception, the others being equal.

    Columns: factor, code, women, conceived, hazard_ratio, low, high. Each code
    is compared with its factor's commonest; low and high bound the 95 %
    interval. Rows with a NULL factor, and women with a code at which nobody
    conceived, are left out. Equal ages are treated by Efron's method. Effects
    that the data don't determine are NULL.
    """
    spark = survey.sparkSession
    ages = drop_missing(first_conception_ages(survey.select("state", "ever_conceived", "age_at_first_conception", "age", *factors)), ["age", *factors])
    path = f"{fresh_folder(spark, 'hazards')}/ages"
    ages.groupBy("age", *factors).agg(F.count("*").alias("women"), F.count_if("event").alias("conceived")).write.parquet(path)
    table = spark.read.parquet(path)
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("code")) for f in factors]))

    def by_code(rows: DataFrame) -> list:
        counts = rows.select("women", "conceived", pairs).groupBy("factor", "code")
        return counts.agg(F.sum("women").alias("women"), F.sum("conceived").alias("conceived")).collect()

    for row in by_code(table):
        if not row.conceived:
            table = table.where(F.col(row.factor) != row.code)
    counts = sorted(by_code(table), key=lambda row: (factors.index(row.factor), row.code))
    common = {f: min((r for r in counts if r.factor == f), key=lambda r: (-r.women, r.code), default=None) for f in factors}
    levels = [(r.factor, r.code) for r in counts if r is not common[r.factor]]
    effects, errors = fit_hazards(table, levels) if levels else (np.zeros(0), np.zeros(0))
    found = dict(zip(levels, zip(effects.tolist(), errors.tolist())))
    out = []
    for r in counts:
        effect, error = found.get((r.factor, r.code), (0.0, np.nan))
        ratio = None if np.isnan(effect) else float(np.exp(effect))
        bounds = [None, None] if np.isnan(error) else [float(np.exp(effect + s * 1.96 * error)) for s in (-1, 1)]
        out.append((r.factor, r.code, r.women, r.conceived, ratio, *bounds))
    return spark.createDataFrame(
        out, "factor string, code int, women bigint, conceived bigint, hazard_ratio double, low double, high double"
    )


def run_first_conception_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression over a tables folder."""
    return first_conception_hazards(ingest_tables(spark, tables_dir))
