"""Forecast next week's inference cost per model.

Per-model daily cost is noisy, while total demand has a trend and weekly seasonality. The forecast
is therefore top-down: predict the total, then allocate it by each model's recent share. This also
adapts to newly launched and retired models within days.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from tokentide.analytics.cost import aggregate_cost_by
from tokentide.functions.exact import micros_to_usd, ratio, total
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.models.evaluation import QualityMetrics
from tokentide.operators.calendar import days_between
from tokentide.runtime import checkpoint

HORIZON_DAYS = 7

_SHARE_HALF_LIFE_DAYS = 5
_TOTAL_HALF_LIFE_DAYS = 21
_OUTLIER_LOG_RATIO = 0.15
_REWEIGHTING_ITERATIONS = 30


def forecast_cost(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each model's forecast and actual cost for the seven days after the training ``cutoff`` (inclusive).

    ``baseline_cost_usd`` is a seasonal naive baseline: the cost on the same day of the previous week.
    """
    daily_costs = checkpoint(
        aggregate_cost_by(
            events.filter("model_name IS NOT NULL"), "model_name", "event_date"
        )
    )
    is_training_day = f"event_date <= {literal(cutoff)}"
    daily_totals = dict(
        daily_costs.filter(is_training_day)
        .groupBy("event_date")
        .sum("cost_micros")
        .collect()
    )
    horizon = days_between(
        cutoff + timedelta(days=1), cutoff + timedelta(days=HORIZON_DAYS)
    )
    forecast_entries = ", ".join(
        f"{literal(day)}, {literal(amount)}"
        for day, amount in zip(horizon, forecast_total_cost(daily_totals, horizon))
    )

    recency_weight = (
        f"pow(0.5, datediff({literal(cutoff)}, event_date) / {_SHARE_HALF_LIFE_DAYS})"
    )
    weighted_cost = only_if(
        is_training_day, f"greatest(cost_micros, 0) * {recency_weight}"
    )
    # The collected map is bounded: at most one entry per calendar day for each model.
    model_costs = daily_costs.groupBy("model_name").agg(
        *named_columns(
            weight=f"sum({weighted_cost})",
            costs="map_from_entries(collect_list(struct(event_date, cost_micros)))",
        )
    )
    share = f"coalesce({ratio('weight', 'all_weight')}, 0)"
    return (
        model_costs.filter("weight IS NOT NULL")
        .withColumn("all_weight", daily_costs.selectExpr(total(weighted_cost)).scalar())
        .selectExpr(
            "*", f"explode(map({forecast_entries})) AS (event_date, expected_total)"
        )
        .selectExpr(
            "model_name",
            "event_date",
            f"{micros_to_usd('coalesce(costs[event_date], 0)')} AS actual_cost_usd",
            f"{micros_to_usd(f'expected_total * {share}')} AS forecast_cost_usd",
            f"{micros_to_usd('coalesce(costs[event_date - 7], 0)')} AS baseline_cost_usd",
        )
    )


def forecast_total_cost(
    daily_totals: Mapping[date, float], days: Sequence[date]
) -> list[float]:
    """Forecast the total cost on ``days`` using a log-linear trend with day-of-week seasonality.

    Days without cost are treated as missing, not zero. Iteratively reweighted least squares
    downweights spikes and outages, and light regularisation gives a flat forecast for a short history.
    """
    observed_days = sorted(day for day, amount in daily_totals.items() if amount > 0)
    if not observed_days:
        return [0.0] * len(days)

    def build_design_matrix(dates: Sequence[date]) -> np.ndarray:
        weeks = [(day - observed_days[-1]).days / 7 for day in dates]
        weekdays = np.array([day.weekday() for day in dates])
        return np.column_stack(
            [np.ones(len(dates)), weeks, weekdays >= 5, np.eye(7)[weekdays]]
        )

    design = build_design_matrix(observed_days)
    log_costs = np.log([daily_totals[day] for day in observed_days])
    penalties = np.diag([0, 0.5, 0.05, *[1] * 7])
    recency_weights = 0.5 ** (-7 * design[:, 1] / _TOTAL_HALF_LIFE_DAYS)
    fitted = np.median(log_costs)
    for _ in range(_REWEIGHTING_ITERATIONS):
        weighted_design_t = (
            design.T
            * recency_weights
            / (1 + ((log_costs - fitted) / _OUTLIER_LOG_RATIO) ** 2)
        )
        coefficients = np.linalg.solve(
            weighted_design_t @ design + penalties, weighted_design_t @ log_costs
        )
        fitted = design @ coefficients
    return np.exp(build_design_matrix(days) @ coefficients).tolist()


def measure_forecast(forecast: DataFrame) -> QualityMetrics:
    """Compute the total absolute error in USD for the forecast and the previous-week baseline."""
    metrics = named_columns(
        error_usd="sum(abs(forecast_cost_usd - actual_cost_usd))",
        baseline_error_usd="sum(abs(baseline_cost_usd - actual_cost_usd))",
    )
    return forecast.select(*metrics).first().asDict()
