"""Diagnostics for tracing the feed's data quality issues so they can be fixed upstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    split,
    struct,
    when,
)

from haulsight.functions.numeric import percent
from haulsight.functions.rules import REASONS_COLUMN, REASON_SEPARATOR, accepted
from haulsight.functions.text import strip
from haulsight.operators.fuzzy import edit_distance_join
from haulsight.operators.keyed import first_per_key
from haulsight.plans.feed.quality import FEED_COLUMNS
from haulsight.sources.scratch import materialize


def rejections_by_carrier(tagged: DataFrame) -> DataFrame:
    """Count rejected rows per carrier and rule, with the first and last feed date.

    Rows are pre-aggregated by combination of reasons; a carrier has at most a few dozen of these.
    """
    reason_counts = tagged.groupBy("carrier", REASONS_COLUMN).agg(
        count("*").alias("rows"),
        F.min("feed_date").alias("first_date"),
        F.max("feed_date").alias("last_date"),
    )
    return (
        reason_counts.withColumn(
            "carrier_rows", F.sum("rows").over(Window.partitionBy("carrier"))
        )
        .filter(~accepted())
        .withColumn("reason", explode(split(REASONS_COLUMN, REASON_SEPARATOR)))
        .groupBy("carrier", "reason")
        .agg(
            F.sum("rows").alias("rejected_rows"),
            F.max("carrier_rows").alias("carrier_rows"),
            percent(F.sum("rows"), F.max("carrier_rows")).alias("rejected_pct"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def profile_columns(raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Profile raw string columns: null, blank, padded and distinct counts, max length and mode."""
    value, row_count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    value_counts = (
        raw.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Placeholder rows keep every column in the profile when the input is empty.
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("core", strip(value))
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(col("core") == "").alias("blank_count"),
            count_rows_where((col("core") != "") & (col("core") != value)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("bigint").alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-row_count, value))).alias(
                "top_value"
            ),
        )
    )


def match_city_spellings(
    raw: DataFrame, cities: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unknown location to the nearest known city by case-insensitive edit distance.

    ``matched_city`` is null if no city is within ``max_distance``. Ties are broken by name.
    """
    locations = array(strip(col("origin")), strip(col("destination")))
    spelling_counts = (
        raw.select(explode(locations).alias("spelling"))
        .filter(col("spelling") != "")
        .groupBy("spelling")
        .agg(count("*").alias("mentions"))
    )
    unmatched = materialize(
        spelling_counts.join(cities, col("spelling") == col("city"), "left_anti")
    )
    spellings = unmatched.select("spelling", lower("spelling").alias("text"))
    city_names = cities.select(
        col("city").alias("matched_city"), lower("city").alias("word")
    )
    candidates = edit_distance_join(
        spellings, "text", city_names.distinct(), "word", max_distance
    )
    best_matches = first_per_key(
        candidates.drop("text", "word"), ["spelling"], ["distance", "matched_city"]
    )
    return unmatched.join(best_matches, "spelling", "left")
