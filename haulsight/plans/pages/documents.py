"""Parsing of raw carrier pages, delivered as one JSON document per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from haulsight.functions.json_values import layout, parse_json, with_parser_limit
from haulsight.plans.pages.records import FIELD_MAPPINGS, RECORD_LAYOUT


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Parse ``file, text`` rows once as shared input for the three functions below.

    Returns one row per element of a file's ``shipments`` array, or a single row if it has none.
    """
    parsed_df, page = parse_json(documents, "text")
    is_blank = col("text").rlike(r"\A[ \t\r\n]*+\z")
    parse_error = when(is_blank, "empty").when(~page.is_object(), "unparsable")
    return (
        parsed_df.withColumn("fault", parse_error)
        .select(
            "file",
            "fault",
            when(col("fault") == "unparsable", col("text")).alias("text"),
            page["shipments"].cast(f"array<{layout(RECORD_LAYOUT)}>").alias("listed"),
        )
        .select(
            "file",
            "fault",
            "text",
            posexplode_outer("listed").alias("item_no", "record"),
        )
        .select("*", *[field.column() for field in FIELD_MAPPINGS])
        .withColumn("is_record", col("record").isNotNull())
        .drop("record")
    )


def extract_flat_records(items: DataFrame) -> DataFrame:
    """Return each record's source file, array index and flattened columns."""
    return items.filter("is_record").select(
        "file", "item_no", *[field.name for field in FIELD_MAPPINGS]
    )


def filter_unparsable_files(items: DataFrame) -> DataFrame:
    """Return the name and full text of each non-blank file that is not exactly one JSON object."""
    return with_parser_limit(items.select("file", "text").dropna(), "text")


def classify_files(items: DataFrame) -> DataFrame:
    """Classify each file as 'empty', 'unparsable', 'no_shipments' or 'flattened', with totals."""
    record_count = count_if("is_record")
    parsed_status = when(record_count > 0, "flattened").otherwise("no_shipments")
    return (
        items.groupBy("file", "fault")
        .agg(
            coalesce("fault", parsed_status).alias("verdict"),
            record_count.alias("records"),
            (count("item_no") - record_count).alias("skipped_items"),
            coalesce(F.sum("total_charge"), lit(0.0)).alias("total_charge"),
        )
        .drop("fault")
    )
