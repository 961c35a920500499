"""Deduplication to one row per key.

Uses aggregates instead of windows, so each task reduces a hot key to one row before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

Order = Sequence[Column | str]


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, agg_func: Callable
) -> DataFrame:
    row = struct(*[name for name in df.columns if name not in keys])
    deduped = df.groupBy(*keys).agg(agg_func(row, struct(*order)).alias("_row"))
    return deduped.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key."""
    return _pick_row_per_key(df, keys, order, max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key."""
    return _pick_row_per_key(df, keys, order, min_by)
