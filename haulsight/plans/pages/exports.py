"""Completeness checks for paginated exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from haulsight.functions.json_values import parse_json
from haulsight.operators.keyed import last_per_key


def page_completeness(pages: DataFrame) -> DataFrame:
    """Compare received and expected page and record counts for each export.

    Pages without valid ``meta`` are excluded. Refetched pages are deduplicated, keeping the latest.
    """
    parsed_df, page = parse_json(pages, "payload")
    metadata_df = parsed_df.select(
        "page_id",
        page["meta.request_id"].text().alias("export_id"),
        page["meta.page"].whole_number().alias("page_no"),
        page["meta.total_records"].whole_number().alias("announced"),
        coalesce(page["shipments"].length(), lit(0)).alias("records"),
    )
    valid_df = metadata_df.dropna().filter(col("page_no") >= 1)
    counts_match = col("expected_records") == col("received_records")
    return (
        last_per_key(valid_df, ["export_id", "page_no"], ["page_id"])
        .groupBy("export_id")
        .agg(
            count("*").alias("pages_received"),
            (F.max("page_no") - count("*")).alias("missing_pages"),
            F.max("announced").alias("expected_records"),
            F.sum("records").alias("received_records"),
        )
        .withColumn("complete", (col("missing_pages") == 0) & counts_match)
    )
