"""Streaming jobs on the tracking call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, lit, size, window
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.aggregates import sums
from haulsight.functions.numeric import percent
from haulsight.operators.keyed import last_per_key
from haulsight.plans.tracking import responses, retries
from haulsight.sources.stores import AppendOnlyTable, MergeTable, id_range_bucket
from haulsight.sources.tables import TRACKING_ATTEMPTS
from haulsight.streaming.batches import StreamConfig, first_deliveries, is_late_arrival

CALL_SCHEMA = (
    "request_id bigint, outcome string, attempts bigint, final_status int, wait_s double, "
    "slots array<struct<status_code: int, response_class: string, retry_after: bigint>>"
)

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"

# Maps each response class to its per-window count column.
CLASS_COUNTS = {
    responses.OK: "successes",
    responses.RATE_LIMITED: "rate_limited",
    responses.AUTH_ERROR: "auth_errors",
    responses.SERVER_ERROR: "server_errors",
}
WINDOW_COUNTS = ("attempts", *CLASS_COUNTS.values())
WINDOW_SCHEMA = "caller string, window_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in WINDOW_COUNTS
)


def late_attempts(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return the table of late-arriving attempts excluded from a job's results."""
    return AppendOnlyTable(spark, f"{output}/late_attempts", TRACKING_ATTEMPTS.schema)


def _calls_table(spark: SparkSession, output: str) -> MergeTable:
    def keep_most_complete(calls_df: DataFrame) -> DataFrame:
        return last_per_key(calls_df, ["request_id"], [size(array_compact("slots"))])

    return MergeTable(
        spark,
        f"{output}/outcomes",
        CALL_SCHEMA,
        keep_most_complete,
        id_range_bucket("request_id"),
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return the call outcomes written by ``retry_outcomes``."""
    return _calls_table(spark, output).read().drop("slots")


def retry_outcomes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_attempts: int = retries.DEFAULT_POLICY.max_attempts,
    backoff_base: float = retries.DEFAULT_POLICY.backoff_base,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Update each tracking call's outcome as its attempts arrive, in any order.

    Upserts into ``outcomes``. Attempts are accepted regardless of lateness, so each row also stores
    the call's small array of attempt slots. A micro-batch reads and updates only the affected calls.
    """
    policy = retries.RetryPolicy(max_attempts, backoff_base)
    calls_table = _calls_table(spark, output)

    def process_batch(attempts_df: DataFrame, load_id: str) -> None:
        existing_df = calls_table.read_keys(attempts_df.select("request_id"))
        slots_df = retries.aggregate_attempt_slots(
            attempts_df, max_attempts, earlier=existing_df
        )
        calls_table.add(retries.apply_retry_policy(slots_df, policy), load_id)

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({TRACKING_ATTEMPTS: source}, process_batch)


def _windows_table(spark: SparkSession, output: str) -> MergeTable:
    def sum_window_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("caller", "window_start").agg(*sums(*WINDOW_COUNTS))

    return MergeTable(spark, f"{output}/windows", WINDOW_SCHEMA, sum_window_counts)


def _to_window_counts(attempts_df: DataFrame) -> DataFrame:
    response_class = responses.status_class()
    return attempts_df.select(
        "caller",
        window("sent_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias("window_start"),
        lit(1).alias("attempts"),
        *[
            (response_class == name).cast("int").alias(column)
            for name, column in CLASS_COUNTS.items()
        ],
    )


def error_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Count each caller's rate limits, auth failures and server errors in sliding one-hour windows.

    Maintains ``windows``, including open windows. Attempts logged more than an hour late go to
    ``late_attempts`` instead.
    """
    windows_table = _windows_table(spark, output)
    late_table = late_attempts(spark, output)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with first_deliveries(
            batch_df, output, load_id, "request_id", "attempt"
        ) as attempts_df:
            windows_table.add(
                _to_window_counts(attempts_df.filter(~is_late_arrival("sent_at"))),
                load_id,
            )
            late_table.add(attempts_df.filter(is_late_arrival("sent_at")), load_id)

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({TRACKING_ATTEMPTS: source}, process_batch)


def read_error_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored windows with the percentage of unsuccessful attempts."""
    error_pct = percent(col("attempts") - col("successes"), col("attempts"))
    return (
        _windows_table(spark, output)
        .read()
        .withColumn("error_pct", error_pct)
        .drop("successes")
    )
