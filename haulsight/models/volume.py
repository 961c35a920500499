"""Daily booking forecasts per carrier, for capacity planning.

A small carrier's daily volume is too noisy to fit a trend, so the forecast is top-down: network
volume is modelled as a linear trend with weekly seasonality, then allocated by each carrier's
recent share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from haulsight.sources.scratch import materialize

DAYS_PER_WEEK = 7

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 42

# Booking count at which a carrier's weekday share and overall share (the prior) have equal weight.
WEEKDAY_PRIOR_STRENGTH = 5_000


def _forecast_network_volume(
    days: np.ndarray, bookings: np.ndarray, weights: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast days 0 to ``horizon - 1`` from totals at consecutive negative offsets ``days``."""
    weekdays = days % DAYS_PER_WEEK
    future_days = np.arange(horizon)
    trend = np.polynomial.Polynomial([np.average(bookings, weights=weights)])
    for _ in range(3):
        expected = np.bincount(
            weekdays, weights * np.maximum(trend(days), 0), DAYS_PER_WEEK
        )
        observed = np.bincount(weekdays, weights * bookings, DAYS_PER_WEEK)
        seasonality = np.divide(
            observed, expected, out=np.ones(DAYS_PER_WEEK), where=expected > 0
        )
        if len(days) >= 3 * DAYS_PER_WEEK:
            fit_weights = np.sqrt(weights * seasonality[weekdays])
            deseasonalized = (
                bookings / np.where(seasonality > 0, seasonality, 1)[weekdays]
            )
            trend = np.polynomial.Polynomial.fit(days, deseasonalized, 1, w=fit_weights)
    return np.maximum(trend(future_days), 0) * seasonality[future_days % DAYS_PER_WEEK]


def forecast_volume(registry: DataFrame, start: date, horizon: int = 14) -> DataFrame:
    """Return ``forecast`` and ``actual`` bookings per carrier for ``horizon`` days from ``start``.

    The model is fitted only on bookings before ``start``. One total per calendar day is collected
    to the driver.
    """
    day, booking_count = col("day"), col("count")
    days_since_start = datediff(col("created_at").cast("date"), lit(start))
    daily = materialize(
        registry.groupBy("carrier", days_since_start.alias("day")).count()
    )

    totals = dict(
        daily.filter(day < 0).groupBy(day).agg(F.sum(booking_count)).collect()
    )
    days = np.arange(min(totals, default=-1), 0)
    bookings = np.array([totals.get(offset, 0) for offset in days], dtype=float)
    weights = 2.0 ** (days / HALF_LIFE_DAYS)
    network_forecast = _forecast_network_volume(
        days, bookings, weights, horizon
    ).tolist()
    network_by_weekday = np.bincount(
        days % DAYS_PER_WEEK, weights * bookings, DAYS_PER_WEEK
    ).tolist()

    weighted_count = when(day < 0, booking_count * F.pow(2.0, day / HALF_LIFE_DAYS))
    weekday_aggs = [
        F.sum(when(pmod(day, DAYS_PER_WEEK) == weekday, weighted_count))
        for weekday in range(DAYS_PER_WEEK)
    ]
    actual_aggs = [
        F.sum(when(day == offset, booking_count).otherwise(0))
        for offset in range(horizon)
    ]
    carrier_days = (
        daily.groupBy("carrier")
        .agg(
            F.sum(weighted_count).alias("recent"),
            array(*weekday_aggs).alias("by_weekday"),
            array(*actual_aggs).alias("actuals"),
        )
        .filter(col("recent").isNotNull())
        .select("*", posexplode("actuals").alias("day", "actual"))
    )
    overall_share = zeroifnull(try_divide("recent", lit(sum(network_by_weekday))))
    smoothed_share = (
        zeroifnull(col("by_weekday")[day % DAYS_PER_WEEK])
        + WEEKDAY_PRIOR_STRENGTH * overall_share
    ) / (lit(network_by_weekday)[day % DAYS_PER_WEEK] + WEEKDAY_PRIOR_STRENGTH)
    return carrier_days.select(
        "carrier",
        date_add(lit(start), day).alias("forecast_date"),
        "actual",
        (smoothed_share * lit(network_forecast)[day]).alias("forecast"),
    )
