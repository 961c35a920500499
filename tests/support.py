"""Helpers for building small tables and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsight.sources.stores import AppendOnlyTable
from haulsight.sources.tables import Table
from haulsight.sql_specs import build_spec_sql

AS_OF = date(2025, 3, 31)


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from the midnight before a DST change in the session time zone."""
    return datetime(2025, 3, 9) + timedelta(hours=hours, **timedelta_kwargs)


def make_feed_row(
    line_id: int, shipment_id: str | None = "SH1", day: int = 1, **cells: str | None
) -> dict:
    """Build a synthetic raw feed row with valid defaults, overridden by ``cells``."""
    return {
        "line_id": line_id,
        "feed_date": date(2025, 3, day),
        "shipment_id": shipment_id,
        "carrier": "ACME",
        "status": "delivered",
        "carrier_email": "ops@acme.example",
        "origin": "Avon",
        "destination": "Bree",
        "est_delivery": "2025-03-01",
        "delay_days": "0",
        "cost_usd": "100",
    } | cells


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Create an Arrow table from rows. Columns missing from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_table(path: str | Path, table: Table, rows: Iterable[tuple | dict]) -> str:
    """Write rows of an input table as one Parquet file, and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table.schema, rows), path)
    return str(path)


@contextmanager
def stopped_at(table_name: str) -> Iterator[None]:
    """Inject a failure just before a commit to the named table and expect the block to raise."""
    original_commit = AppendOnlyTable._commit

    def commit_or_fail(table: AppendOnlyTable, *args: object) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise OSError("simulated stop")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(AppendOnlyTable, "_commit", commit_or_fail)
        yield


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def stored(spark: SparkSession, table_dir: str | Path, *columns: str) -> list[tuple]:
    """Read sorted rows from a Parquet output, or from the parts in a table's latest manifest."""
    parts = [table_dir]
    if manifest_paths := list(Path(table_dir).glob("_notes/[0-9]*")):
        latest_manifest = json.loads(
            max(manifest_paths, key=lambda path: int(path.name)).read_text()
        )
        parts = [Path(table_dir, name) for name, _ in latest_manifest["parts"]]
    return collect_sorted_rows(
        spark.read.parquet(*map(str, parts), recursiveFileLookup=True), *columns
    )


def read_csv_rows(output_dir: Path, *columns: str) -> list[tuple]:
    """Read the given columns of a CSV output using Python's ``csv`` module."""
    rows = []
    for path in sorted(Path(output_dir).glob("*.csv")):
        with path.open(newline="") as file:
            rows += [
                tuple(record[name] for name in columns)
                for record in csv.DictReader(file)
            ]
    return rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if v is None else (1, 0 if isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float) and not math.isnan(v)]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two results contain the same rows, in any order."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected_rows = sort_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first (got, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement with in-process DuckDB on the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.execute(statement).fetchall()


def run_spec(data_dir: str, name: str, select: str = "*") -> list[tuple]:
    """Run a SQL specification on the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, f"SELECT {select} FROM ({build_spec_sql(name)})")


def assert_matches_spec(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a result has the columns, types and rows of its SQL specification."""
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    spec_schema = run_sql(data_dir, f"DESCRIBE {build_spec_sql(name)}")
    expected_dtypes = [
        (column, spark_types.get(dtype, dtype.lower()))
        for column, dtype, *_ in spec_schema
    ]
    assert result.dtypes == expected_dtypes
    expected_rows = run_spec(data_dir, name)
    assert expected_rows, "these tables do not exercise the query"
    assert_rows(result, expected_rows)


def edit_distance(source: str, target: str) -> int:
    """Compute the Levenshtein distance using the standard dynamic programming algorithm."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
