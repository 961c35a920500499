"""Streaming jobs on the shipment feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.aggregates import sums
from haulsight.jobs.incremental import REJECTED_SCHEMA
from haulsight.operators.keyed import first_per_key
from haulsight.plans.feed import kpis, quality
from haulsight.plans.feed.state import current_rows
from haulsight.sources.scratch import materialize
from haulsight.sources.stores import AppendOnlyTable, MergeTable
from haulsight.sources.tables import RAW_SHIPMENTS
from haulsight.streaming.batches import StreamConfig

STATE_SCHEMA = (
    "shipment_id string, line_id bigint, feed_date date, carrier string, status string, "
    "delay_days double, cost_usd double"
)
BASE_METRIC_SCHEMA = (
    "carrier string, shipments bigint, delivered bigint, in_transit bigint, on_time bigint, "
    "delays bigint, delay_sum decimal(38,20), huge_delay_sum decimal(38,12), "
    "costs bigint, revenue decimal(38,20)"
)


def cleaned_tables(
    spark: SparkSession, output: str
) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Return the clean and rejected tables written by ``clean_shipments``."""
    return (
        AppendOnlyTable(spark, f"{output}/clean", RAW_SHIPMENTS.schema),
        AppendOnlyTable(spark, f"{output}/rejected", REJECTED_SCHEMA),
    )


def clean_shipments(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    as_of: date,
    file_format: str = "csv",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Clean feed files as they land, appending each row to ``clean`` or to ``rejected``."""

    def process_batch(raw_df: DataFrame, load_id: str) -> None:
        tagged_df = materialize(quality.tag_rejections(raw_df, as_of))
        for table, df in zip(
            cleaned_tables(spark, output), quality.split_clean_and_rejected(tagged_df)
        ):
            table.add(df, load_id)

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({RAW_SHIPMENTS: source}, process_batch)


def alerts_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return the alerts table written by ``delay_alerts``."""
    return AppendOnlyTable(
        spark, f"{output}/alerts", STATE_SCHEMA, xxhash64("shipment_id")
    )


def delay_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    as_of: date,
    delay_threshold: float = kpis.DELAY_THRESHOLD,
    file_format: str = "csv",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Emit one alert per shipment, from the first clean row that exceeds ``delay_threshold``.

    Appends to ``alerts``. Later rows never duplicate, update or retract an alert.
    """
    target_table = alerts_table(spark, output)

    def process_batch(raw_df: DataFrame, load_id: str) -> None:
        delayed_df = quality.clean_shipments(raw_df, as_of).filter(
            col("delay_days") > delay_threshold
        )
        alerts_df = first_per_key(
            delayed_df.to(target_table.schema), ["shipment_id"], ["line_id"]
        )
        target_table.add(
            target_table.unseen(materialize(alerts_df), "shipment_id"), load_id
        )

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({RAW_SHIPMENTS: source}, process_batch)


def _tally_table(spark: SparkSession, output: str) -> MergeTable:
    def sum_by_carrier(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("carrier").agg(*sums(*kpis.BASE_METRIC_COLUMNS))

    return MergeTable(
        spark, f"{output}/carriers", BASE_METRIC_SCHEMA, sum_by_carrier, fold_share=0
    )


def _compute_tally_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    new_totals_df = after_df.groupBy("carrier").agg(*kpis.base_metric_aggs())
    old_totals_df = before_df.groupBy("carrier").agg(*kpis.base_metric_aggs())
    return new_totals_df.unionByName(
        old_totals_df.withColumns(
            {name: -col(name) for name in kpis.BASE_METRIC_COLUMNS}
        )
    )


def carrier_kpis(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    as_of: date,
    file_format: str = "csv",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Incrementally update carrier KPIs, counting each shipment once in its latest state.

    ``shipments`` holds each shipment's current state and ``carriers`` the running totals. Each
    micro-batch subtracts its shipments' previous contributions and adds their new ones, so
    shipments outside the batch are never re-aggregated.
    """
    shipment_hash = xxhash64("shipment_id")
    state_table = MergeTable(
        spark, f"{output}/shipments", STATE_SCHEMA, current_rows, shipment_hash
    )
    totals_table = _tally_table(spark, output)

    def process_batch(raw_df: DataFrame, load_id: str) -> None:
        updates_df = materialize(
            current_rows(quality.clean_shipments(raw_df, as_of).to(state_table.schema))
        )
        before_df = materialize(state_table.read_keys(updates_df.select("shipment_id")))
        # Write the totals first, because their delta is computed from the previous shipment state.
        totals_table.add(
            _compute_tally_delta(
                before_df, current_rows(before_df.unionByName(updates_df))
            ),
            load_id,
        )
        state_table.add(updates_df, load_id)

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({RAW_SHIPMENTS: source}, process_batch)


def read_carrier_kpis(spark: SparkSession, output: str) -> DataFrame:
    """Return the unrounded KPIs as of the last completed micro-batch of ``carrier_kpis``."""
    totals_df = _tally_table(spark, output).read()
    return totals_df.filter(col("carrier").isNotNull() & (col("shipments") > 0)).select(
        "carrier",
        "shipments",
        "delivered",
        "in_transit",
        kpis.otif_pct().alias("otif_pct"),
        kpis.mean_delay().alias("avg_delay_days"),
        kpis.revenue().alias("total_revenue"),
    )
