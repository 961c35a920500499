"""Feed cleaning that holds rows for revalidation if their only error is a future delivery date."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from haulsight.functions.rules import REASONS_COLUMN, accepted
from haulsight.plans.feed.quality import (
    FUTURE_DELIVERY_DATE,
    check_delivery_date,
    tag_rejections,
)
from haulsight.sources.formats import union_by_name
from haulsight.sources.quarantine import quarantine_corrupt_records
from haulsight.sources.scratch import materialize_with_metrics, scratch_scope
from haulsight.sources.stores import AppendOnlyTable, id_range_bucket
from haulsight.sources.tables import RAW_SHIPMENTS

VALIDATED_SCHEMA = f"{RAW_SHIPMENTS.schema}, entered_on date, entry_reasons string, state string, cleared_on date"
STATES = ("clean", "released", "held", "rejected")


def _open_tables(spark: SparkSession, output: str) -> list[AppendOnlyTable]:
    names = ("clean", "held", "rejected")
    return [
        AppendOnlyTable(
            spark, f"{output}/{n}", VALIDATED_SCHEMA, id_range_bucket("line_id")
        )
        for n in names
    ]


def _validate_new_rows(raw: DataFrame, as_of: date) -> DataFrame:
    state = when(accepted(), "clean").when(
        col(REASONS_COLUMN) == FUTURE_DELIVERY_DATE, "held"
    )
    return tag_rejections(raw, as_of).withColumns(
        {
            "entered_on": lit(as_of),
            "entry_reasons": col(REASONS_COLUMN),
            "state": state.otherwise("rejected"),
            "cleared_on": when(accepted(), lit(as_of)),
        }
    )


def _revalidate_held_rows(held: DataFrame, as_of: date) -> DataFrame:
    is_due = check_delivery_date(col("est_delivery"), as_of).isNull()
    state = when(is_due, "released").otherwise("held")
    return held.withColumns({"state": state, "cleared_on": when(is_due, lit(as_of))})


def release_held_rows(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date,
    file_format: str = "csv",
    splittable: bool = False,
) -> dict[str, int]:
    """Clean new feed rows, holding those with a future delivery date until they are due.

    Maintains the ``clean``, ``held`` and ``rejected`` tables and returns this run's row count per
    state. Each ``line_id`` is ingested and released at most once, so it is safe to repeat a run
    or to follow an interrupted run with a different one.
    """
    clean, held, rejected = _open_tables(spark, output)
    state, load_id = col("state"), uuid.uuid4().hex
    with scratch_scope(spark):
        incoming = RAW_SHIPMENTS.receive(spark, source, file_format, splittable)
        raw, corrupt_count = quarantine_corrupt_records(
            incoming, output, f"{as_of} {source}"
        )
        existing = union_by_name(
            [t.read_keys(raw.select("line_id")) for t in (clean, held, rejected)]
        )
        new_rows = _validate_new_rows(
            raw.join(existing.select("line_id"), "line_id", "left_anti"), as_of
        )
        revalidated = _revalidate_held_rows(clean.unseen(held.read(), "line_id"), as_of)
        validated, counts = materialize_with_metrics(
            union_by_name([new_rows, revalidated]),
            **{n: count_if(state == n) for n in STATES},
        )
        if counts["rejected"]:
            rejected.add(validated.filter(state == "rejected"), load_id)
        if counts["clean"] or counts["released"]:
            clean.add(validated.dropna(subset="cleared_on"), load_id)
        held.replace(validated.filter(state == "held"), load_id)
    return counts | {"unreadable": corrupt_count}


def read_validated_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written by ``release_held_rows``, including their state."""
    return union_by_name([table.read() for table in _open_tables(spark, output)])
