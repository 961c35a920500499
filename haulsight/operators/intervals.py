"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from haulsight.functions.aggregates import sums
from haulsight.functions.times import period_number


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing other columns.

    Intervals that start in the same ``gap``-wide time bucket always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket, even for a hot key.
    """
    sum_columns = [
        name for name in intervals.columns if name not in (*keys, start_col, end_col)
    ]
    merge_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *sums(*sum_columns),
    ]
    window = Window.partitionBy(*keys).orderBy(start_col)
    merge_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        intervals.groupBy(*keys, period_number(col(start_col), gap).alias("_period"))
        .agg(*merge_aggs)
        .withColumn("_apart", col(start_col) > merge_cutoff)
        .withColumn("_run", count_if("_apart").over(window))
        .groupBy(*keys, "_run")
        .agg(*merge_aggs)
        .select(*intervals.columns)
    )
