"""Forecast a holding's next quarterly valuation before it is reported.

A holding's growth is modeled as market growth plus an excess that tends to persist. The model regresses each
quarter's excess growth on its earlier values and adds the mean market growth to the prediction.
"""

import logging
from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.dates import MONTHS_PER_QUARTER, period_number, quarter_end
from stakebook.functions.statistics import deterministic_sum
from stakebook.models.book import Book
from stakebook.models.valuations import (
    HOLDING_KEY,
    VALUATION_KEY,
    filter_valid_holdings,
)
from stakebook.operators.timelines import cumulative_window, timeline_window
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.storage.files import materialize
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Quarterly log growth beyond this is excluded from training as a data entry error. Forecasts are clipped to it.
MAX_PLAUSIBLE_GROWTH = 0.5
# Number of zero-excess pseudo-observations that shrink a holding's average excess toward zero.
PRIOR_QUARTERS = 3
# Keeps the regression solvable, and its weights near zero, when there is little history.
RIDGE_PENALTY = 0.01

_FEATURES = ("last_excess", "excess_before", "average_excess")


def last_closed_quarter(run_date: date) -> date:
    """Return the last day of the quarter preceding the one that contains `run_date`."""
    return date(
        run_date.year, run_date.month - (run_date.month - 1) % MONTHS_PER_QUARTER, 1
    ) - timedelta(days=1)


def forecast_company_valuations(valuations: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the next quarter-end value of each holding valued on `cutoff`, training only on data up to that date.

    `actual_amount` is the reported valuation for that quarter end, or null if there is none.
    """
    date_col = F.col("valuation_date")
    amount = F.col("valuation_amount")
    holdings = filter_valid_holdings(valuations).select(*VALUATION_KEY, amount)
    holdings = materialize(
        holdings.filter(date_col <= quarter_end(F.lit(cutoff + timedelta(days=1))))
    )
    history = _with_features(holdings.filter((date_col <= cutoff) & (amount > 0)))

    drift, weights = _fit_ridge_regression(history)
    growth = sum(
        (weight * F.col(feature) for feature, weight in weights.items()), F.lit(drift)
    )
    clipped_growth = F.greatest(
        F.least(growth, F.lit(MAX_PLAUSIBLE_GROWTH)), F.lit(-MAX_PLAUSIBLE_GROWTH)
    )
    forecasts = history.filter(date_col == cutoff).select(
        *HOLDING_KEY,
        amount.alias("last_amount"),
        (amount * F.exp(clipped_growth)).alias("forecast_amount")
    )
    actuals = holdings.filter(
        (date_col > cutoff) & (date_col == quarter_end(date_col))
    ).select(*HOLDING_KEY, amount.alias("actual_amount"))
    return forecasts.join(actuals, HOLDING_KEY, "left")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Count `holdings` with a positive actual and compute the median relative error of `model` and `last_value`."""
    actual = F.col("actual_amount").cast("double")
    errors = (
        F.percentile_approx(F.abs(F.col(prediction_col) - actual) / actual, 0.5).alias(
            name
        )
        for name, prediction_col in {
            "model": "forecast_amount",
            "last_value": "last_amount",
        }.items()
    )
    return forecasts.filter(actual > 0).agg(F.count("*").alias("holdings"), *errors)


def _with_features(valuations: DataFrame) -> DataFrame:
    """Add quarterly `growth`, the `_FEATURES` as of each valuation date, and the `next_excess` label."""
    window = timeline_window(HOLDING_KEY, "valuation_date")
    running_window = cumulative_window(HOLDING_KEY, "valuation_date")
    log_amount = F.log("valuation_amount")
    quarter = period_number("valuation_date", MONTHS_PER_QUARTER)
    growth = F.try_divide(
        log_amount - F.lag(log_amount).over(window),
        quarter - F.lag(quarter).over(window),
    )
    df = valuations.withColumns({"quarter": quarter, "growth": growth})
    df = df.withColumn(
        "growth", F.when(F.abs("growth") <= MAX_PLAUSIBLE_GROWTH, F.col("growth"))
    )

    # One row per quarter regardless of data volume, so it is safe to broadcast.
    market = df.groupBy("quarter").agg(
        F.try_divide(deterministic_sum(F.col("growth")), F.count("growth")).alias(
            "market"
        )
    )
    excess = F.col("growth") - F.col("market")
    features = {
        "last_excess": excess,
        "excess_before": F.lag(excess).over(window),
        "average_excess": F.sum(excess).over(running_window)
        / (F.count(excess).over(running_window) + PRIOR_QUARTERS),
        "next_excess": F.lead(excess).over(window),
    }
    return (
        df.join(F.broadcast(market), "quarter", "left")
        .withColumns(features)
        .fillna(0.0, list(_FEATURES))
    )


def _fit_ridge_regression(history: DataFrame) -> tuple[float, dict[str, float]]:
    """Return the mean quarterly growth and ridge regression weights, aggregating the normal equations in Spark."""
    columns = [*_FEATURES, "next_excess"]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    has_label = F.col("next_excess").isNotNull()
    products = (
        deterministic_sum(F.when(has_label, F.col(columns[i]) * F.col(columns[j])))
        for i, j in index_pairs
    )
    drift, *sums = history.agg(
        F.try_divide(deterministic_sum(F.col("growth")), F.count("growth")), *products
    ).first()

    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, sums):
        moments[i, j] = moments[j, i] = value or 0.0
    weights = np.linalg.solve(
        moments[:-1, :-1] + RIDGE_PENALTY * np.eye(len(_FEATURES)), moments[:-1, -1]
    )
    return drift or 0.0, dict(zip(_FEATURES, weights.tolist()))


def run_forecast_company_valuations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast valuations for the run date's quarter and publish the error metrics as `forecast_errors`."""
    cutoff = last_closed_quarter(settings.run_date)
    warehouse = warehouse or Warehouse.sandbox(spark)
    forecasts = materialize(
        forecast_company_valuations(Book.open(spark, data_dir).valuations, cutoff)
    )
    errors = warehouse.publish_table(
        OPERATIONS, "forecast_errors", forecast_errors(forecasts)
    )
    logger.info(
        "forecast on %d holdings: median error %s, against %s for the last value",
        *errors.first()
    )
    return forecasts
