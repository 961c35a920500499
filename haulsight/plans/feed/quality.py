"""Shipment feed validation: trim strings, apply five rules and tag rows with rejection reasons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.numeric import is_numeric_string
from haulsight.functions.rules import (
    REASONS_COLUMN,
    accepted,
    holds,
    failed_rule_codes,
    require,
)
from haulsight.functions.text import SEPARATOR_CONTROLS, WHITE_SPACE, named, strip
from haulsight.functions.times import parse_date

# The columns of a shipment CSV file.
FEED_COLUMNS = (
    "shipment_id",
    "carrier",
    "status",
    "carrier_email",
    "origin",
    "destination",
    "est_delivery",
    "delay_days",
    "cost_usd",
)

# String values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Full-string match for an address of the form local@domain.tld.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# The only transient rejection reason: it no longer applies once the delivery date is reached.
FUTURE_DELIVERY_DATE = "FUTURE_DELIVERY_DATE"

MIN_COST, MAX_COST = 0.0, 10_000.0
BIGINT_LIMIT = 2.0**63


def strip_strings(
    df: DataFrame, null_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Trim all string columns, preserving case, and replace ``null_tokens`` with null."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    trim_chars = WHITE_SPACE + SEPARATOR_CONTROLS
    trimmed_df = df.withColumns(
        {name: strip(named(name), trim_chars) for name in string_cols}
    )
    return trimmed_df.withColumns(
        {
            name: when(~named(name).isin(*null_tokens), named(name))
            for name in string_cols
        }
    )


def check_shipment_id(shipment_id: Column) -> Column:
    """Return MISSING_SHIPMENT_ID if the ID is null."""
    return require(shipment_id.isNotNull(), "MISSING_SHIPMENT_ID")


def check_email(email: Column) -> Column:
    """Return INVALID_EMAIL if the address is null or malformed."""
    return require(email.rlike(EMAIL_PATTERN), "INVALID_EMAIL")


def check_cost(cost: Column, low: float = MIN_COST, high: float = MAX_COST) -> Column:
    """Return INVALID_COST unless the cost is null or a number in [``low``, ``high``]."""
    in_range = is_numeric_string(cost) & cost.try_cast("double").between(low, high)
    return require(cost.isNull() | in_range, "INVALID_COST")


def check_delivery_date(est_delivery: Column, as_of: date) -> Column:
    """Return INVALID_DELIVERY_DATE if null or invalid, FUTURE_DELIVERY_DATE if after ``as_of``."""
    return when(parse_date(est_delivery).isNull(), "INVALID_DELIVERY_DATE").when(
        est_delivery.try_cast("date") > as_of, FUTURE_DELIVERY_DATE
    )


def check_delay(delay: Column) -> Column:
    """Return INVALID_DELAY unless numeric and in bigint range, NEGATIVE_DELAY if -1 or less."""
    days = delay.try_cast("double")
    # Doubles lose precision near the bigint limits, so check boundary values as decimals.
    fits_bigint = delay.try_cast("decimal(38,18)").try_cast("bigint").isNotNull()
    is_valid = is_numeric_string(delay) & ((F.abs(days) < BIGINT_LIMIT) | fits_bigint)
    return when(~holds(is_valid), "INVALID_DELAY").when(days <= -1, "NEGATIVE_DELAY")


def tag_rejections(
    raw_df: DataFrame, as_of: date, has_delay_col: Column | None = None
) -> DataFrame:
    """Trim strings and add ``rejection_reasons``, which is empty for a clean row.

    Missing columns are treated as null, but sources without a delay column skip the delay rules.
    For input from multiple sources, ``has_delay_col`` marks the rows whose source has that column.
    """

    def col_or_null(name: str) -> Column:
        return (
            col(name).cast("string")
            if name in raw_df.columns
            else lit(None).cast("string")
        )

    if has_delay_col is None:
        has_delay_col = lit("delay_days" in raw_df.columns)
    reasons = failed_rule_codes(
        check_shipment_id(col_or_null("shipment_id")),
        check_email(col_or_null("carrier_email")),
        check_cost(col_or_null("cost_usd")),
        check_delivery_date(col_or_null("est_delivery"), as_of),
        when(has_delay_col, check_delay(col_or_null("delay_days"))),
    )
    return strip_strings(raw_df).withColumn(REASONS_COLUMN, evaluate_once(reasons))


def split_clean_and_rejected(tagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into clean and rejected rows, keeping the reasons column only on rejected rows."""
    return tagged_df.filter(accepted()).drop(REASONS_COLUMN), tagged_df.filter(
        ~accepted()
    )


def cast_feed_columns(clean_df: DataFrame) -> DataFrame:
    """Cast the delivery date, delay and cost columns from strings to their target types."""
    types = {"est_delivery": "date", "delay_days": "double", "cost_usd": "double"}
    return clean_df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def clean_shipments(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Validate a raw feed and return the typed clean rows used by all feed reports."""
    clean_df, _ = split_clean_and_rejected(tag_rejections(raw_df, as_of))
    return cast_feed_columns(clean_df)


def quality_counts() -> list[Column]:
    """Return ``total_count``, ``clean_count`` and ``rejected_count`` aggregates for tagged rows."""
    return [
        count(REASONS_COLUMN).alias("total_count"),
        count_if(accepted()).alias("clean_count"),
        count_if(~accepted()).alias("rejected_count"),
    ]


def quality_summary(tagged_df: DataFrame) -> DataFrame:
    """Count total, clean and rejected rows per feed date, plus a grand total as period 'all'."""
    daily_df = tagged_df.groupBy("feed_date").agg(*quality_counts())
    count_cols = daily_df.columns[1:]
    total_df = daily_df.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )
    return daily_df.select(
        col("feed_date").cast("string").alias("period"), *count_cols
    ).unionByName(total_df.withColumn("period", lit("all")))
