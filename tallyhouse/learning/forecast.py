"""Forecast next week's pushes per repository with exponential smoothing fitted to prior weeks."""

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, datediff, lit

from tallyhouse.functions.times import day_of
from tallyhouse.periods import Days
from tallyhouse.runtime.scratch import materialize

MEMORY_WEEKS = 5
BACKTEST_WEEKS = 2

DECAYS = (0.0, 0.3, 0.5, 0.7, 0.9)
DISCOUNTS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.5)


class Smoother(NamedTuple):
    """An exponentially weighted mean whose weights shrink by a factor of ``decay`` per week.

    ``discount`` is subtracted from the mean: most low-activity repositories get no pushes in a
    given week, so the forecast with the lowest absolute error is below their mean.
    ``Smoother(0, 0)`` is the naive forecast, which repeats the last week.
    """

    decay: float
    discount: float
    memory_weeks: int = MEMORY_WEEKS

    def forecast_sql(self, week: int) -> str:
        """Build a SQL expression that forecasts ``week_<week>`` from the preceding weeks."""
        weights = [self.decay**lag for lag in range(self.memory_weeks)]
        terms = " + ".join(
            f"{w}D * week_{week + 1 + lag}" for lag, w in enumerate(weights)
        )
        return f"greatest(0D, ({terms}) / {sum(weights)}D - {self.discount}D)"


def forecast_pushes(
    pushes: DataFrame,
    cutoff: date,
    memory_weeks: int = MEMORY_WEEKS,
    backtest_weeks: int = BACKTEST_WEEKS,
) -> DataFrame:
    """Return previous, actual and forecast weekly pushes per repository seen before ``cutoff``.

    Each forecast uses a lookback window of ``memory_weeks``. The smoother is selected by its error
    on the last ``backtest_weeks`` before the cutoff. Older pushes only determine which
    repositories are included.
    """
    history = materialize(
        _pivot_weekly_pushes(pushes, cutoff, memory_weeks + backtest_weeks)
    )
    return history.selectExpr(
        "repo",
        "week_1 AS previous_pushes",
        "week_0 AS actual_pushes",
        f"{fit_smoother(history, memory_weeks, backtest_weeks).forecast_sql(0)} AS forecast",
    )


def fit_smoother(
    history: DataFrame, memory_weeks: int, backtest_weeks: int
) -> Smoother:
    """Grid-search in a single pass for the smoother with the lowest absolute backtest error."""
    candidates = [
        Smoother(*params, memory_weeks) for params in product(DECAYS, DISCOUNTS)
    ]
    weeks = range(1, backtest_weeks + 1)
    errors = [
        " + ".join(f"abs({c.forecast_sql(w)} - week_{w})" for w in weeks)
        for c in candidates
    ]
    totals = history.selectExpr(
        *(f"coalesce(sum({error}), 0)" for error in errors)
    ).first()
    return min(zip(totals, candidates, strict=True))[1]


def _pivot_weekly_pushes(pushes: DataFrame, cutoff: date, past_weeks: int) -> DataFrame:
    """Pivot push counts by week: ``week_0`` starts at ``cutoff``, ``week_1`` precedes it, etc."""
    week = col("week")
    weeks = range(past_weeks + 1)
    return (
        pushes.filter(Days(last=cutoff + timedelta(6)).cover_time(col("created_at")))
        .withColumn("week", ceil(datediff(lit(cutoff), day_of("created_at")) / 7))
        .groupBy("repo")
        .agg(
            F.max(week).alias("age"),
            *(count_if(week == w).alias(f"week_{w}") for w in weeks),
        )
        .filter(col("age") > 0)
    )
