"""Jobs that separate clean shipment rows from rejected ones."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from haulsight.functions.rules import REASONS_COLUMN, accepted
from haulsight.plans.feed import uploads
from haulsight.plans.feed.kpis import UnusableInput
from haulsight.plans.feed.quality import (
    quality_counts,
    split_clean_and_rejected,
    tag_rejections,
)
from haulsight.sources.formats import (
    CORRUPT_RECORD_COLUMN,
    read_csv_permissive,
    union_by_name,
)
from haulsight.sources.outputs import publish
from haulsight.sources.scratch import materialize, scratch_scope
from haulsight.sources.tables import SHIPMENT_UPLOADS


def clean_shipments(
    spark: SparkSession, source: str, output: str, as_of: date, splittable: bool = False
) -> dict[str, int]:
    """Clean the shipment CSV feed so that reports only use valid rows.

    Reads each file using its own header, trims fields and applies the five data quality rules.
    Delivery dates after ``as_of`` count as future dates. Writes the CSV directories ``clean`` and
    ``rejected`` (with rejection reasons), and an ``unreadable`` table of corrupt records.
    """
    tagged_dfs = [
        tag_rejections(df, as_of)
        for df in read_csv_permissive(spark, source, splittable)
    ]
    if not tagged_dfs:
        raise UnusableInput(f"There is no input at {source}")
    sink = when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "unreadable").when(
        accepted(), "clean"
    )
    with scratch_scope(spark):
        tagged = union_by_name(tagged_dfs).withColumn(
            "_sink", sink.otherwise("rejected")
        )
        materialized = materialize(tagged, apart_by="_sink")
        clean, rejected, unreadable = (
            materialized.filter(col("_sink") == name).drop("_sink")
            for name in ("clean", "rejected", "unreadable")
        )
        row_counts = publish(
            spark,
            output,
            csv={
                "clean": clean.drop(CORRUPT_RECORD_COLUMN, REASONS_COLUMN),
                "rejected": rejected.drop(CORRUPT_RECORD_COLUMN),
            },
            parquet={"unreadable": unreadable.select(f"{CORRUPT_RECORD_COLUMN}.*")},
        )
    return {"total_count": sum(row_counts.values())} | {
        f"{n}_count": c for n, c in row_counts.items()
    }


def clean_uploads(
    spark: SparkSession, source: str, output: str, as_of: date
) -> dict[str, int]:
    """Clean CSV files uploaded by offices, parsing each with its own header.

    ``source`` is a table with one file per row. Writes the CSV directories ``clean`` and
    ``rejected``, an ``unreadable`` table of quarantined files, and a ``files`` table of per-file
    counts. A malformed file does not affect other files.
    """
    with scratch_scope(spark):
        parsed = materialize(
            uploads.parse_uploads(SHIPMENT_UPLOADS.read(spark, source))
        )
        tagged = materialize(uploads.tag_uploaded_records(parsed, as_of))
        file_stats = (
            parsed.select(
                "upload_id", "file_name", col("fault").isNull().alias("readable")
            )
            .join(
                tagged.groupBy("upload_id").agg(*quality_counts()), "upload_id", "left"
            )
            .fillna(0)
        )
        row_counts = publish(
            spark,
            output,
            csv=dict(zip(("clean", "rejected"), split_clean_and_rejected(tagged))),
            parquet={
                "files": file_stats,
                "unreadable": uploads.filter_unreadable_uploads(parsed),
            },
        )
    validation_counts = {
        f"{name}_count": row_counts.pop(name) for name in ("clean", "rejected")
    }
    return (
        {"total_count": sum(validation_counts.values())}
        | validation_counts
        | row_counts
    )
