"""Jobs that apply incremental loads to stored tables.

``source`` is a directory with one file or subdirectory per load. Names must sort in arrival
order, and a load that is still being written must have a name starting with an underscore.

A load's name is its ID, and each run skips loads that have already been committed. Within a
load, the table that serves as the commit log is always written last.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.plans.feed import kpis, quality, state
from haulsight.plans.pages import records
from haulsight.session import estimate_num_tasks
from haulsight.sources import files
from haulsight.sources.outputs import publish_partitions
from haulsight.sources.quarantine import read_with_quarantine
from haulsight.sources.scratch import materialize, scratch_scope
from haulsight.sources.stores import AppendOnlyTable, MergeTable
from haulsight.sources.tables import CARRIER_PAGES, RAW_SHIPMENTS, Table

REJECTED_SCHEMA = f"{RAW_SHIPMENTS.schema}, {REASONS_COLUMN} string"
CURRENT_SHIPMENT_SCHEMA = (
    "shipment_id string, line_id bigint, feed_date date, carrier string, status string, "
    "origin string, destination string, est_delivery date, delay_days double, cost_usd double"
)
PAGE_SHIPMENT_SCHEMA = (
    f"{records.FLAT_SCHEMA}, page_id bigint, fetched_at timestamp_ntz, item_no bigint"
)
DAY_QUALITY_SCHEMA = (
    "feed_date date, total_count bigint, clean_count bigint, rejected_count bigint"
)
DAY_SUMMARY_SCHEMA = (
    "carrier string, total_shipments bigint, delivered bigint, in_transit bigint, otif_pct double, "
    "avg_delay_days double, max_delay_days bigint, total_revenue double, "
    "avg_cost_per_ship double, feed_date date"
)


def _apply_new_loads(
    table: Table,
    source: str,
    output: str,
    commit_log: AppendOnlyTable,
    process_load: Callable[[DataFrame, str], None],
    file_format: str,
    splittable: bool,
) -> dict[str, int]:
    """Call ``process_load`` with the rows and ID of each load not yet in ``commit_log``."""
    spark = commit_log.spark
    if not files.exists(spark, source):
        raise FileNotFoundError(f"There is no folder of loads at {source}")
    counts = {"loads_applied": 0, "unreadable": 0}
    for load_id in files.list_names(spark, source):
        if not commit_log.has_load(load_id):
            with scratch_scope(spark):
                path = f"{source}/{load_id}"
                df, corrupt_count = read_with_quarantine(
                    spark, table, path, output, file_format, splittable
                )
                process_load(df, load_id)
            counts["loads_applied"] += 1
            counts["unreadable"] += corrupt_count
    return counts


def current_shipments(spark: SparkSession, output: str) -> MergeTable:
    """Return the target table of ``upsert_shipments``."""
    return MergeTable(
        spark, f"{output}/current", CURRENT_SHIPMENT_SCHEMA, state.current_rows
    )


def upsert_shipments(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date,
    file_format: str = "csv",
    splittable: bool = False,
) -> dict[str, int]:
    """Upsert feed loads into a typed table with the latest state of each shipment.

    Maintains the ``current`` table. Invalid rows go to ``rejected`` and are not merged.
    """
    current = current_shipments(spark, output)
    quarantine = AppendOnlyTable(spark, f"{output}/rejected", REJECTED_SCHEMA)

    def process_load(raw: DataFrame, load_id: str) -> None:
        clean, rejected = quality.split_clean_and_rejected(
            materialize(quality.tag_rejections(raw, as_of))
        )
        quarantine.add(rejected, load_id)
        current.add(quality.cast_feed_columns(clean), load_id)

    return _apply_new_loads(
        RAW_SHIPMENTS, source, output, current, process_load, file_format, splittable
    )


def page_shipments(spark: SparkSession, output: str) -> MergeTable:
    """Return the target table of ``merge_pages``."""
    return MergeTable(
        spark, f"{output}/current", PAGE_SHIPMENT_SCHEMA, records.current_records
    )


def merge_pages(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "json",
    splittable: bool = False,
) -> dict[str, int]:
    """Merge carrier page loads into a table with the latest flattened record per shipment.

    Maintains the ``current`` table. Records without an ID go to ``unidentified``, and pages with
    invalid JSON go to ``unparsable``. The result does not depend on load order.
    """
    current = page_shipments(spark, output)
    quarantine = AppendOnlyTable(spark, f"{output}/unidentified", PAGE_SHIPMENT_SCHEMA)
    unparsable = AppendOnlyTable(
        spark, f"{output}/unparsable", records.UNPARSABLE_SCHEMA
    )

    def process_load(pages: DataFrame, load_id: str) -> None:
        flattened = materialize(records.flatten_shipments(pages, keep_unparsable=True))
        shipments = flattened.filter(col("unparsable").isNull())
        unparsable.add(records.filter_unparsable_pages(flattened).distinct(), load_id)
        quarantine.add(
            shipments.filter(col("shipment_id").isNull()).distinct(), load_id
        )
        current.add(shipments, load_id)

    return _apply_new_loads(
        CARRIER_PAGES, source, output, current, process_load, file_format, splittable
    )


def _recompute_daily_summaries(
    spark: SparkSession, output: str, feed_dates: list[date], num_tasks: int
) -> None:
    partition_paths = [
        f"{output}/clean/feed_date={feed_date}" for feed_date in feed_dates
    ]
    reader = spark.read.schema(f"{RAW_SHIPMENTS.schema}, load string")
    clean = reader.option("basePath", f"{output}/clean").parquet(*partition_paths)
    summaries = kpis.carrier_kpis(quality.cast_feed_columns(clean), per=["feed_date"])
    repartitioned = summaries.repartition(min(len(feed_dates), num_tasks), "feed_date")
    publish_partitions(repartitioned, f"{output}/summaries", "feed_date")


def daily_close(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date,
    file_format: str = "csv",
    splittable: bool = False,
) -> dict[str, int]:
    """Clean and summarize the feed by day, recomputing days affected by late-arriving rows.

    Maintains ``clean``, ``rejected`` and the carrier ``summaries``, all partitioned by feed date,
    and records each load's daily row counts in ``quality``. Only partitions that receive new
    clean rows are re-read and have their summaries recomputed.
    """
    commit_log = AppendOnlyTable(spark, f"{output}/quality", DAY_QUALITY_SCHEMA)
    files.make_folder(spark, f"{output}/summaries")
    recomputed_dates = set()

    def process_load(raw: DataFrame, load_id: str) -> None:
        num_tasks = estimate_num_tasks(
            spark, files.size_in_bytes(spark, f"{source}/{load_id}")
        )
        # Range partitioning limits the files per day while spreading skewed days across tasks.
        repartitioned = raw.repartitionByRange(num_tasks, "feed_date", "line_id")
        tagged = materialize(quality.tag_rejections(repartitioned, as_of))
        clean, rejected = quality.split_clean_and_rejected(
            tagged.withColumn("load", lit(load_id))
        )
        publish_partitions(clean, f"{output}/clean", "feed_date", "load")
        publish_partitions(rejected, f"{output}/rejected", "feed_date", "load")
        feed_dates = [
            row.feed_date for row in clean.select("feed_date").distinct().collect()
        ]
        if feed_dates:
            _recompute_daily_summaries(spark, output, feed_dates, num_tasks)
        commit_log.add(
            tagged.groupBy("feed_date").agg(*quality.quality_counts()), load_id
        )
        recomputed_dates.update(feed_dates)

    counts = _apply_new_loads(
        RAW_SHIPMENTS, source, output, commit_log, process_load, file_format, splittable
    )
    return counts | {"days_restated": len(recomputed_dates)}


def read_daily_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the carrier KPIs per feed date written by ``daily_close``."""
    summaries = spark.read.schema(DAY_SUMMARY_SCHEMA).parquet(f"{output}/summaries")
    return summaries.select("feed_date", *summaries.drop("feed_date").columns)
