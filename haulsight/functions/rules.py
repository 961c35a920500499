"""Row-level validation rules that return reason codes instead of raising.

A rule is a column expression that evaluates to a reason code, or null if the row passes. Every
validator in the library is a list of these expressions, and custom rules compose the same way.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

REASONS_COLUMN = "rejection_reasons"
REASON_SEPARATOR = ";"
MALFORMED_PAYLOAD = "MALFORMED_PAYLOAD"


def holds(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def require(condition: Column, code: str) -> Column:
    """Build a rule that returns ``code`` when ``condition`` is false or null."""
    return when(~holds(condition), code)


def failed_rule_codes(*rules: Column) -> Column:
    """Concatenate the codes of all failed rules in order; empty string if the row passes."""
    return concat_ws(REASON_SEPARATOR, *rules)


def accepted() -> Column:
    """Check if a validated row passed all rules."""
    return col(REASONS_COLUMN) == ""
