"""Helpers to prevent repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, no matter how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse a
    payload for every field tested. Spark never inlines generator output, so ``explode`` acts as
    an optimization barrier. Use this as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(expr))
