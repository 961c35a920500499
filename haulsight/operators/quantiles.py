"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum

BINS_PER_LOG_UNIT = 1024


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: Fraction
) -> DataFrame:
    """Return each group's ``group_rows`` and ``quantile``, the value at rank ceil(quantile * n).

    Rows with a null key or value are dropped. Spark's ``percentile`` buffers a whole group in one
    task. Instead, a log-scale histogram locates the bin containing the target rank, and only that
    bin's distinct values are sorted. Each bin has a relative width of about 0.1%.
    """
    value = col(value_col)
    bin_number = floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    value_counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_bin", bin_number)
    )
    window = Window.partitionBy(*keys)

    def reaches_target_rank(cumulative_count: Column) -> Column:
        return (
            cumulative_count * quantile.denominator
            >= col("group_rows") * quantile.numerator
        )

    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("_rows").alias("_in_bin"))
        .withColumn("group_rows", F.sum("_in_bin").over(window))
        .withColumn(
            "_below", F.sum("_in_bin").over(window.orderBy("_bin")) - col("_in_bin")
        )
        .filter(~reaches_target_rank(col("_below")))
        .filter(reaches_target_rank(col("_below") + col("_in_bin")))
    )
    return (
        value_counts.join(target_bins, [*keys, "_bin"])
        .withColumn(
            "_through", col("_below") + F.sum("_rows").over(window.orderBy(value_col))
        )
        .filter(reaches_target_rank(col("_through")))
        .groupBy(*keys, "group_rows")
        .agg(F.min(value_col).alias("quantile"))
    )
