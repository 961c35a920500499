"""As-of join: match each row to the nearest earlier or later row of another table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, struct, when

from haulsight.operators.keyed import Order, last_per_key
from haulsight.operators.ordered import with_previous


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tie_breakers: Order = (),
    within: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its time.

    With ``forward``, match the earliest row at or after it instead. Ties are resolved by the
    greatest ``tie_breakers``. The right columns are null if there is no match or the time
    difference exceeds ``within``. Apart from ``keys``, the two sides must not share a column name.

    To avoid a range join, both sides are unioned and sorted by time, and ``right`` values are
    forward-filled onto the ``left`` rows.
    """

    def to_timeline(df: DataFrame, time_col: str, struct_col: str) -> DataFrame:
        row = struct(*df.drop(*keys).columns)
        return df.select(*keys, col(time_col).alias("_time"), row.alias(struct_col))

    dedup_keys = [*keys, right_time_col]
    deduped_right = last_per_key(
        right.dropna(subset=dedup_keys), dedup_keys, [right_time_col, *tie_breakers]
    )
    timeline = to_timeline(left, left_time_col, "_left").unionByName(
        to_timeline(deduped_right, right_time_col, "_right"), allowMissingColumns=True
    )
    is_left = col("_left").isNotNull()
    # The hash lets range partitioning split rows that have the same key and timestamp.
    order = [desc("_time") if forward else asc("_time"), is_left, F.hash("_left")]
    matched = with_previous(
        timeline, "_match", "_right", keys, order, ignore_nulls=True
    )

    time_diff = F.abs(col("_time") - col("_match")[right_time_col])
    in_tolerance = time_diff.isNotNull() if within is None else time_diff <= lit(within)
    left_columns = [name if name in keys else f"_left.{name}" for name in left.columns]
    return (
        matched.filter(is_left)
        .withColumn("_match", when(in_tolerance, col("_match")))
        .select(*left_columns, "_match.*")
    )
