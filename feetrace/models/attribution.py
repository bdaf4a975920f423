"""Attribute the week's delivery failures to gateway, operator and day effects."""

from __future__ import annotations

from itertools import count
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import CONNECTION_KEY, COUNTRY
from feetrace.functions.arrays import array_sum
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.scratch import pin_as_table

# Maps each factor to the key columns that identify its levels.
FACTORS = {
    "gateway_factor": ["gateway"],
    "operator_factor": [COUNTRY, "operator_code"],
    "day_factor": ["day"],
}

# A level has converged when its expected failures are within either tolerance of the observed count.
_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE = 0.25
# Number of past sweeps used for extrapolation, and the maximum change it can make to a log factor.
_EXTRAPOLATION_HISTORY_SIZE = 5
_MAX_EXTRAPOLATION_STEP = 3.0


def failure_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the failure rate per connection and day into three multiplicative factors.

    Unlike its raw failure rate, a gateway's factor controls for the mix of operators it serves.
    Only ratios between levels of the same factor are meaningful.
    """
    transactions = open_tables(spark, source).during(
        "billing_transactions", settings.week
    )
    cells = (
        filter_billable_attempts(transactions, settings.week, having=CONNECTION_KEY)
        .groupBy(*CONNECTION_KEY, F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_delivered()).alias("failures"),
        )
    )
    return fit_factors(cells)


def fit_factors(cells: DataFrame) -> DataFrame:
    """Add `FACTORS` and `expected_failures` by iterative proportional fitting.

    Each sweep rescales the factors in turn so that expected failures match observed failures per
    level. Convergence is slow when a factor approaches zero, so the log factors are extrapolated
    from recent sweeps using Anderson acceleration (Anderson, 1965). Extrapolations that lower the
    likelihood are rolled back, so every accepted step improves the fit and the loop terminates for
    any contingency table.
    """
    input_columns = cells.columns
    best_fit = current_fit = pin_as_table(
        cells.withColumns(dict.fromkeys(FACTORS, F.lit(1.0)))
    )
    history, best_likelihood = [], -np.inf
    for iteration in count():
        updated_fit = pin_as_table(_run_sweep(current_fit, iteration))
        sweep_ids = [*history, iteration]
        unconverged_count, likelihood = _evaluate_fit(updated_fit)
        if not unconverged_count:
            return updated_fit.select(
                *input_columns,
                *FACTORS,
                _expected_failures().alias("expected_failures"),
            )
        if likelihood < best_likelihood and history:
            current_fit, history = best_fit.select(*input_columns, *FACTORS), []
        else:
            best_fit, best_likelihood, history = (
                updated_fit,
                likelihood,
                sweep_ids[-_EXTRAPOLATION_HISTORY_SIZE:],
            )
            history_columns = (f"sweep_{sweep_id}" for sweep_id in history)
            current_fit = updated_fit.select(
                *input_columns,
                *_extrapolate_factors(updated_fit, sweep_ids),
                *history_columns,
            )


def _expected_failures() -> Column:
    return prod(map(F.col, FACTORS), start=F.col("attempts"))


def _run_sweep(cells: DataFrame, number: int) -> DataFrame:
    """Rescale each factor in turn, storing the log factors and log steps in `sweep_<number>`."""
    for factor, level_key in FACTORS.items():
        ratio = F.zeroifnull(
            F.try_divide(F.sum("failures"), F.sum(_expected_failures()))
        )
        ratios = cells.groupBy(*level_key).agg(ratio.alias(f"{factor}_ratio"))
        cells = cells.join(ratios, level_key).withColumn(
            factor, F.col(factor) * F.col(f"{factor}_ratio")
        )
    # A level with no failures keeps a factor of 0 and is excluded from extrapolation.
    log_factors, log_steps = (
        F.array(*(F.zeroifnull(F.log(factor + suffix)) for factor in FACTORS))
        for suffix in ("", "_ratio")
    )
    return cells.withColumn(
        f"sweep_{number}", F.struct(log_factors.alias("logs"), log_steps.alias("steps"))
    )


def _evaluate_fit(cells: DataFrame) -> tuple[int, float]:
    """Return the number of unconverged levels and a Poisson log-likelihood score."""
    observed = F.sum("failures")
    expected = F.sum(_expected_failures())
    tolerance = F.greatest(_RELATIVE_TOLERANCE * observed, F.lit(_ABSOLUTE_TOLERANCE))
    likelihood = F.sum(F.col("failures") * F.log(_expected_failures())) - expected
    return (
        cells.groupingSets(list(FACTORS.values()), *CONNECTION_KEY, "day")
        .agg(
            (F.abs(expected - observed) > tolerance).alias("misfit"),
            likelihood.alias("likelihood"),
        )
        .agg(F.count_if("misfit"), F.sum("likelihood"))
        .first()
    )


def _step_inner_products(cells: DataFrame, sweep_ids: list[int]) -> np.ndarray:
    """Return the weighted Gram matrix of the sweeps' changes to log expected failures."""
    steps = F.array(
        *(array_sum(f"sweep_{sweep_id}.steps", "double") for sweep_id in sweep_ids)
    )
    inner_products = (
        cells.select("*", F.posexplode(steps).alias("row", "one"))
        .select("*", F.posexplode(steps).alias("column", "other"))
        .groupBy("row", "column")
        .agg(F.sum(_expected_failures() * F.col("one") * F.col("other")))
    )
    return np.reshape(
        [total for _, _, total in sorted(inner_products.collect())],
        (len(sweep_ids), -1),
    )


def _extrapolate_factors(cells: DataFrame, sweep_ids: list[int]) -> list[Column]:
    """Extrapolate the factors, weighting the sweeps to minimize the norm of their combined step."""
    gram_matrix = _step_inner_products(cells, sweep_ids)
    ridge = np.diag(1e-7 * np.diag(gram_matrix) + 1e-100)
    raw_weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(sweep_ids)))
    weights = dict(
        zip(sweep_ids, (raw_weights / raw_weights.sum()).tolist(), strict=True)
    )

    def extrapolate(index: int, factor: str) -> Column:
        log_factors = {
            sweep_id: F.col(f"sweep_{sweep_id}.logs")[index] for sweep_id in sweep_ids
        }
        step = (
            sum(weight * log_factors[sweep_id] for sweep_id, weight in weights.items())
            - log_factors[sweep_ids[-1]]
        )
        clipped_step = F.greatest(
            F.least(step, F.lit(_MAX_EXTRAPOLATION_STEP)),
            F.lit(-_MAX_EXTRAPOLATION_STEP),
        )
        return (F.col(factor) * F.exp(clipped_step)).alias(factor)

    return [extrapolate(index, factor) for index, factor in enumerate(FACTORS)]
