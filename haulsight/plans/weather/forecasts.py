"""Measure the accuracy of the weather service's next-day forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, min_by, struct, zeroifnull

from haulsight.functions.aggregates import max_columns, sums
from haulsight.functions.rules import accepted
from haulsight.operators.skew import salted_join
from haulsight.plans.weather.readings import validate_weather
from haulsight.sources.scratch import materialize

FORECAST_COLUMNS = ("tomorrow_max_c", "tomorrow_min_c", "tomorrow_outlook")
CITY_DAY_KEYS = ("query_city", "target_date")


def _aggregate_daily_observations(readings: DataFrame) -> DataFrame:
    """Compute the min and max temperature and the most frequent condition per city and day."""
    condition = col("observed_condition")
    sort_key = struct(condition.isNull(), -col("readings"), condition)
    return (
        readings.groupBy("query_city", col("day").alias("target_date"), condition)
        .agg(
            count("*").alias("readings"),
            F.max("observed_temp_c").alias("observed_max_c"),
            F.min("observed_temp_c").alias("observed_min_c"),
        )
        .groupBy(*CITY_DAY_KEYS)
        .agg(
            *sums("readings"),
            *max_columns("observed_max_c"),
            F.min("observed_min_c").alias("observed_min_c"),
            min_by(condition, sort_key).alias("observed_condition"),
        )
    )


def compute_forecast_accuracy(responses: DataFrame) -> DataFrame:
    """Compare each valid response's forecast with the next UTC day's readings for its city.

    Errors are forecast minus observed. Defaults for missing fields do not count as observations.
    """
    day = col("fetched_at").cast("date").alias("day")
    readings = materialize(
        validate_weather(responses, with_observed=True)
        .filter(accepted())
        .select(
            "fetch_id",
            "query_city",
            day,
            *FORECAST_COLUMNS,
            "observed_temp_c",
            "observed_condition",
        )
        .distinct()
    )
    forecasts = readings.dropna("all", subset=FORECAST_COLUMNS).select(
        "fetch_id",
        "query_city",
        date_add("day", 1).alias("target_date"),
        *FORECAST_COLUMNS,
    )
    return salted_join(
        forecasts, _aggregate_daily_observations(readings), CITY_DAY_KEYS, "left"
    ).select(
        *forecasts.columns,
        zeroifnull("readings").alias("readings"),
        "observed_max_c",
        "observed_min_c",
        "observed_condition",
        (col("tomorrow_max_c") - col("observed_max_c")).alias("max_error_c"),
        (col("tomorrow_min_c") - col("observed_min_c")).alias("min_error_c"),
        (col("tomorrow_outlook") == col("observed_condition")).alias("outlook_hit"),
    )
