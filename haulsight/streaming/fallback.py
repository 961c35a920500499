"""Fallback vendor statuses for failed tracking service calls.

A stream-stream join would match every failure of a frequently polled shipment with all of its
vendor responses. Instead, each micro-batch runs an as-of join over only the affected shipments
and days, and the output table retains the best match so far. The result is therefore independent
of duplicates and arrival order.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.times import DAY, epoch_day
from haulsight.operators.asof import asof_join
from haulsight.operators.keyed import last_per_key
from haulsight.operators.skew import salted_join
from haulsight.plans.tracking.responses import SERVER_ERROR, status_class
from haulsight.plans.vendors.statuses import (
    has_known_status,
    normalise_responses,
    precedence,
)
from haulsight.sources.scratch import materialize
from haulsight.sources.stores import AppendOnlyTable, MergeTable, collect_buckets
from haulsight.sources.tables import TRACKING_ATTEMPTS, VENDOR_ANSWERS
from haulsight.streaming.batches import StreamConfig, is_late_arrival
from haulsight.streaming.tracking import late_attempts
from haulsight.streaming.vendors import late_answers

# Maximum age of a vendor response that can be used as a fallback.
MAX_AGE = DAY

FAILURE_COLUMNS = ("request_id", "attempt", "shipment_id", "sent_at")
TIE_BREAK = ("poll_id", "precedence")
CANDIDATE_SCHEMA = (
    "shipment_id string, polled_at timestamp_ntz, poll_id bigint, precedence bigint, "
    "source_vendor string, fallback_status string"
)
FALLBACK_SCHEMA = (
    f"request_id bigint, attempt int, sent_at timestamp_ntz, {CANDIDATE_SCHEMA}"
)


def _fallback_table(spark: SparkSession, output: str) -> MergeTable:
    def get_latest_matches(df: DataFrame) -> DataFrame:
        return last_per_key(df, FAILURE_COLUMNS, ["polled_at", *TIE_BREAK])

    return MergeTable(
        spark,
        f"{output}/fallbacks",
        FALLBACK_SCHEMA,
        get_latest_matches,
        epoch_day("sent_at"),
    )


def _to_fallback_candidates(answers: DataFrame) -> DataFrame:
    known_status_df = normalise_responses(answers).filter(has_known_status())
    return known_status_df.select(
        col("requested_id").alias("shipment_id"),
        "polled_at",
        "poll_id",
        precedence(),
        "source_vendor",
        col("normalised_status").alias("fallback_status"),
    )


def _read_within_max_age(
    table: AppendOnlyTable, df: DataFrame, time_col: str, direction: int
) -> DataFrame:
    """Read rows for the shipments in ``df`` from day buckets up to ``MAX_AGE`` after (1) or before (-1)."""
    offsets = range(math.ceil(MAX_AGE / DAY) + 1)
    days = {
        day + direction * offset
        for day in collect_buckets(df, epoch_day(time_col))
        for offset in offsets
    }
    shipment_ids_df = df.select("shipment_id").distinct()
    return salted_join(
        table.read_buckets(days), shipment_ids_df, ["shipment_id"], "inner"
    )


def tracking_fallback(
    spark: SparkSession,
    attempts: str,
    answers: str,
    output: str,
    checkpoint: str,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Match each tracking server error with the latest vendor status from the preceding 24 hours.

    Maintains ``fallbacks`` and appends candidate vendor statuses to ``offers``. Rows logged more
    than an hour late go to ``late_attempts`` and ``late_answers`` instead. Either input stream
    may be ahead of the other.
    """
    fallback_table = _fallback_table(spark, output)
    candidate_table = AppendOnlyTable(
        spark, f"{output}/offers", CANDIDATE_SCHEMA, epoch_day("polled_at")
    )

    def process_batch(
        attempts_df: DataFrame, responses_df: DataFrame, load_id: str
    ) -> None:
        late_attempts(spark, output).add(
            attempts_df.filter(is_late_arrival("sent_at")), load_id
        )
        late_answers(spark, output).add(
            responses_df.filter(is_late_arrival("polled_at")), load_id
        )
        new_candidates_df = materialize(
            _to_fallback_candidates(responses_df.filter(~is_late_arrival("polled_at")))
        )
        candidate_table.add(new_candidates_df, load_id)

        affected_df = _read_within_max_age(
            fallback_table, new_candidates_df, "polled_at", 1
        )
        new_failures_df = attempts_df.filter(
            ~is_late_arrival("sent_at") & (status_class() == SERVER_ERROR)
        )
        failures_df = new_failures_df.select(*FAILURE_COLUMNS).union(
            affected_df.select(*FAILURE_COLUMNS)
        )
        failures_df = materialize(failures_df.distinct())
        candidates_df = _read_within_max_age(
            candidate_table, failures_df, "sent_at", -1
        )
        join_keys = ["shipment_id"]
        joined_df = asof_join(
            failures_df,
            candidates_df,
            join_keys,
            "sent_at",
            "polled_at",
            TIE_BREAK,
            MAX_AGE,
        )
        fallback_table.add(joined_df, load_id)

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start(
        {TRACKING_ATTEMPTS: attempts, VENDOR_ANSWERS: answers}, process_batch
    )


def read_fallbacks(spark: SparkSession, output: str) -> DataFrame:
    """Return each failed attempt with its fallback vendor status, or nulls if there is none."""
    return (
        _fallback_table(spark, output).read().drop("sent_at", "polled_at", "precedence")
    )
