"""Approximate distinct counts of polled shipments, rolled up from mergeable daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

# 2 ** 14 registers: at most 16 kB a day, for a standard error under 1%.
SKETCH_PRECISION = 14


def build_daily_sketches(responses: DataFrame) -> DataFrame:
    """Compute the exact log row count and a HyperLogLog sketch of polled IDs per UTC day."""
    # Hash the ID first because the sketch would skip an empty string.
    return responses.groupBy(col("polled_at").cast("date").alias("poll_date")).agg(
        count("*").alias("log_rows"),
        hll_sketch_agg(xxhash64("requested_id"), SKETCH_PRECISION).alias("sketch"),
    )


def estimate_shipments_polled(daily_sketches: DataFrame) -> DataFrame:
    """Count log rows and estimate distinct shipments per day, per month and overall ('all')."""
    day = col("poll_date").cast("string")
    aggregations = [
        coalesce(F.sum("log_rows"), lit(0)).alias("log_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("shipments"),
    ]
    periods = daily_sketches.withColumn("period", explode(array(day, day.substr(1, 7))))
    grand_total = daily_sketches.agg(*aggregations).withColumn("period", lit("all"))
    return periods.groupBy("period").agg(*aggregations).unionByName(grand_total)
