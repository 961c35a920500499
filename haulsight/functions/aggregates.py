"""Aggregate expressions shared across plans."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx


def sums(*col_names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def max_columns(*col_names: str) -> list[Column]:
    """Return the maximum of each column, aliased to its original name."""
    return [F.max(name).alias(name) for name in col_names]


def approx_quantiles(
    col_name: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return named approximate quantiles computed from a single mergeable sketch.

    Each result is an actual value from the column, with no interpolation.
    """
    estimates = percentile_approx(
        col_name, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(label) for index, label in enumerate(quantiles)]
