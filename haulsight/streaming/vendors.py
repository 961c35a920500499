"""Streaming jobs on the vendor response log.

Results are merged into the output table on every micro-batch instead of waiting for a watermark
to finalise them. Polls and sessions that are still open can therefore be read at any time.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat, concat_ws, lit
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.aggregates import max_columns
from haulsight.operators.intervals import merge_intervals
from haulsight.plans.vendors.agreement import STATUS_COLUMNS, with_status_columns
from haulsight.plans.vendors.statuses import call_failed, normalise_responses
from haulsight.sources.stores import AppendOnlyTable, MergeTable
from haulsight.sources.tables import VENDOR_ANSWERS
from haulsight.streaming.batches import StreamConfig, first_deliveries, is_late_arrival

SESSION_GAP = timedelta(minutes=30)

_STATUS_FIELDS = ", ".join(f"{column} string" for column in STATUS_COLUMNS.values())
POLL_SCHEMA = f"poll_id bigint, requested_id string, calls bigint, unreachable boolean, {_STATUS_FIELDS}"
SESSION_SCHEMA = (
    "requested_id string, first_polled_at timestamp_ntz, last_polled_at timestamp_ntz, "
    "calls bigint, failed bigint"
)


def late_answers(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return the table of late-arriving responses excluded from a job's results."""
    return AppendOnlyTable(spark, f"{output}/late_answers", VENDOR_ANSWERS.schema)


def _merge_answers(
    stream: StreamConfig,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    target_table: MergeTable,
) -> StreamingQuery:
    late_table = late_answers(stream.spark, stream.output)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with first_deliveries(
            batch_df, stream.output, load_id, "poll_id", "source_vendor"
        ) as responses_df:
            target_table.add(
                transform(responses_df.filter(~is_late_arrival("polled_at"))), load_id
            )
            late_table.add(responses_df.filter(is_late_arrival("polled_at")), load_id)

    return stream.start({VENDOR_ANSWERS: source}, process_batch)


def _polls_table(spark: SparkSession, output: str) -> MergeTable:
    def aggregate_by_poll(df: DataFrame) -> DataFrame:
        return df.groupBy("poll_id", "requested_id").agg(
            F.sum("calls").alias("calls"),
            bool_and("unreachable").alias("unreachable"),
            *max_columns(*STATUS_COLUMNS.values()),
        )

    return MergeTable(spark, f"{output}/polls", POLL_SCHEMA, aggregate_by_poll)


def _to_poll_rows(answers: DataFrame) -> DataFrame:
    statuses_df = with_status_columns(normalise_responses(answers))
    return statuses_df.withColumns({"calls": lit(1), "unreachable": call_failed()})


def vendor_polls(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Aggregate vendor responses, which arrive independently, into one result per poll.

    Maintains ``polls``. Responses logged more than an hour late go to ``late_answers`` instead.
    """
    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return _merge_answers(stream, source, _to_poll_rows, _polls_table(spark, output))


def read_polls(spark: SparkSession, output: str) -> DataFrame:
    """Return each poll's call count, usable responses as ``vendor=status``, and whether all calls failed."""
    vendor_statuses = [
        concat(lit(f"{vendor}="), column) for vendor, column in STATUS_COLUMNS.items()
    ]
    return (
        _polls_table(spark, output)
        .read()
        .select(
            "poll_id",
            "requested_id",
            "calls",
            sum(status.isNotNull().cast("bigint") for status in vendor_statuses).alias(
                "usable"
            ),
            concat_ws(";", *vendor_statuses).alias("statuses"),
            "unreachable",
        )
    )


def sessions_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the sessions table written by ``polling_sessions``."""

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        return merge_intervals(
            sessions_df,
            ["requested_id"],
            "first_polled_at",
            "last_polled_at",
            SESSION_GAP,
        )

    return MergeTable(spark, f"{output}/sessions", SESSION_SCHEMA, merge_sessions)


def _to_session_rows(answers: DataFrame) -> DataFrame:
    return answers.withColumns(
        {
            "first_polled_at": col("polled_at"),
            "last_polled_at": col("polled_at"),
            "calls": lit(1),
            "failed": call_failed().cast("int"),
        }
    )


def polling_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Group each shipment's polls into sessions, to show which calls a cache would save.

    A gap of more than 30 minutes ends a session. Maintains ``sessions``. Responses logged more
    than an hour late go to ``late_answers`` instead.
    """
    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return _merge_answers(
        stream, source, _to_session_rows, sessions_table(spark, output)
    )
