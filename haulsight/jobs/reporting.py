"""Build and read the operations report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from haulsight.functions.numeric import parse_number
from haulsight.plans.feed import kpis
from haulsight.sources import files
from haulsight.sources.formats import (
    CORRUPT_RECORD_COLUMN,
    read_written_csv,
    read_csv_permissive,
    split_corrupt_records,
    union_by_name,
)
from haulsight.sources.outputs import publish
from haulsight.sources.scratch import materialize, scratch_scope

# Output schema of ``read_report_lines``.
REPORT_COLUMN_TYPES = {
    "section": "string",
    "line_no": "bigint",
    "label": "string",
    "shipments": "bigint",
    "otif_pct": "double",
    "avg_delay_days": "double",
    "total_revenue": "double",
}

# Maps the column names in the report's CSV files to the schema above.
REPORT_COLUMN_RENAMES = {
    "volume_rank": "line_no",
    "carrier": "label",
    "route": "label",
    "total_shipments": "shipments",
    "shipment_count": "shipments",
    "overall_otif": "otif_pct",
    "avg_delay": "avg_delay_days",
}


def _read_shipments(spark: SparkSession, source: str, splittable: bool) -> DataFrame:
    dfs = (
        read_csv_permissive(spark, source, splittable)
        if files.exists(spark, source)
        else []
    )
    if not dfs:
        raise kpis.UnusableInput(f"There is no input at {source}")
    shipments = union_by_name([kpis.require_columns(df) for df in dfs])
    relevant_columns = ("line_id", *kpis.REPORT_COLUMNS, CORRUPT_RECORD_COLUMN)
    selected_columns = [name for name in shipments.columns if name in relevant_columns]
    numeric_columns = {
        name: parse_number(col(name)) for name in ("delay_days", "cost_usd")
    }
    return shipments.select(*selected_columns).withColumns(numeric_columns)


def operations_report(
    spark: SparkSession,
    source: str,
    output: str,
    top_n: int = kpis.TOP_ROUTES,
    delay_threshold: float = kpis.DELAY_THRESHOLD,
    splittable: bool = False,
) -> dict[str, int]:
    """Build the operations report from the cleaning job's CSV output.

    Writes the CSV directories ``overall``, ``carriers`` and ``routes`` (both by descending volume)
    and ``flagged`` (rows more than ``delay_threshold`` days late). Fails before writing anything
    if the input is missing, is empty or lacks a required column.
    """
    with scratch_scope(spark):
        raw_shipments = materialize(_read_shipments(spark, source, splittable))
        shipments, corrupt_records = split_corrupt_records(raw_shipments)
        kpis.require_input(shipments)
        base_metrics = materialize(
            kpis.aggregate_base_metrics(shipments, "origin", "destination", "carrier")
        )
        sections = {
            "overall": kpis.overall_kpis(base_metrics),
            "carriers": kpis.rank_carriers_by_volume(base_metrics),
            "routes": kpis.top_routes(base_metrics, top_n),
            "flagged": kpis.flag_delayed(shipments, delay_threshold),
        }
        return publish(
            spark, output, csv=sections, parquet={"unreadable": corrupt_records}
        )


def read_report_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read a report's overall, carrier, route and flagged sections into a single DataFrame."""
    flagged = read_written_csv(spark, f"{output}/flagged").agg(
        count("*").alias("shipments")
    )
    sections = {
        "overall": read_written_csv(spark, f"{output}/overall"),
        "carrier": read_written_csv(spark, f"{output}/carriers"),
        "route": read_written_csv(spark, f"{output}/routes"),
        "flagged": flagged,
    }
    return reduce(
        DataFrame.union, [_to_report_lines(name, df) for name, df in sections.items()]
    )


def _to_report_lines(section: str, df: DataFrame) -> DataFrame:
    lines = df.withColumnsRenamed(REPORT_COLUMN_RENAMES)
    defaults = {"section": section, "line_no": 1, "label": "all"}
    missing_columns = {
        name: lit(defaults.get(name))
        for name in REPORT_COLUMN_TYPES
        if name not in lines.columns
    }
    typed_columns = [
        col(name).cast(data_type) for name, data_type in REPORT_COLUMN_TYPES.items()
    ]
    return lines.withColumns(missing_columns).select(*typed_columns)
