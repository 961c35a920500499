"""Streaming extraction of tracking scans from carrier pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.times import epoch_day
from haulsight.plans.pages.records import UNPARSABLE_SCHEMA, filter_unparsable_pages
from haulsight.plans.pages.scans import SCAN_KEY, is_scan, explode_events
from haulsight.sources.scratch import materialize_with_metrics
from haulsight.sources.stores import AppendOnlyTable, id_range_bucket
from haulsight.sources.tables import CARRIER_PAGES
from haulsight.streaming.batches import StreamConfig

SCAN_SCHEMA = (
    "shipment_id string, event_time timestamp_ntz, event_type string, location string"
)


def events_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return the table of scans written by ``tracking_events``."""
    return AppendOnlyTable(
        spark, f"{output}/events", SCAN_SCHEMA, epoch_day("event_time")
    )


def tracking_events(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_format: str = "json",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Extract tracking scans from carrier pages, deduplicating scans repeated on later pages.

    Appends to ``events`` and quarantines pages with invalid JSON in ``unparsable``. Duplicates can
    arrive arbitrarily late, so each scan is checked against the stored scans for its event date.
    """
    target_table = events_table(spark, output)
    quarantine_table = AppendOnlyTable(
        spark, f"{output}/unparsable", UNPARSABLE_SCHEMA, id_range_bucket("page_id")
    )

    def process_batch(pages_df: DataFrame, load_id: str) -> None:
        exploded_df = explode_events(pages_df, keep_unparsable=True)
        events_df, metrics = materialize_with_metrics(
            exploded_df.select(*SCAN_KEY, "unparsable").distinct(),
            unparsable=count("unparsable"),
        )
        target_table.add(
            target_table.unseen(events_df.filter(is_scan()), *SCAN_KEY), load_id
        )
        if metrics["unparsable"]:
            quarantine_table.add(
                quarantine_table.unseen(filter_unparsable_pages(events_df), "page_id"),
                load_id,
            )

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({CARRIER_PAGES: source}, process_batch)
