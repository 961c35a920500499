"""Readers and writers for Parquet, JSON Lines and CSV files.

CSV files have a header, and values preserve commas, quotes, line breaks and whitespace. Corrupt
records are never truncated or repaired. The permissive readers and ``parse_batch`` keep them
intact in ``CORRUPT_RECORD_COLUMN`` for a job to quarantine, while the strict readers fail on them.
"""

import csv
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    format_string,
    from_json,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    replace,
    size,
    struct,
    substring_index,
    to_csv,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from haulsight.functions.evaluation import evaluate_once
from haulsight.sources.files import list_names, literal_path
from haulsight.sources.scratch import materialize

FORMATS = ("parquet", "json", "csv")

# Null for a valid row. Otherwise it holds the corrupt record, and the other columns are undefined.
CORRUPT_RECORD_COLUMN = "_unreadable"
CORRUPT_RECORD_SCHEMA = "file string, text string, fault string"
_CORRUPT_RECORD_FIELD = f"{CORRUPT_RECORD_COLUMN} struct<{CORRUPT_RECORD_SCHEMA}>"

# RFC 4180: a quote is escaped by doubling it, and a backslash is an ordinary character.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Without an explicit nullValue, Spark also reads "" as null. These Unicode noncharacters act as
# the sentinel, so a cell containing exactly this string is read as null.
NULL_MARKER = "\uffff\ufffe"

_CSV_READ_OPTIONS = _CSV_DIALECT | {
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_MARKER,
}

# Spark only exposes a record's raw text on a schema mismatch, so pad the schema to force one.
_EXTRA_CELLS = 8

_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"[ \t]*+|(?!")[^,]*+)'

# Spark's default for text formats would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | _TIMESTAMP_OPTIONS | {"header": True},
    "json": _TIMESTAMP_OPTIONS,
}


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _read_csv_records(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    num_columns: int,
    splittable: bool,
) -> DataFrame:
    """Read each record's ``file``, ``split`` offset, leading ``cells`` and raw ``text``."""
    cell_names = [f"cell{index}" for index in range(num_columns + _EXTRA_CELLS)]
    schema = ", ".join(f"{name} string" for name in (*cell_names, "text"))
    text = coalesce("text", to_csv(struct(*cell_names), _CSV_DIALECT))
    records = reader.options(**_CSV_READ_OPTIONS).csv(
        path, schema, multiLine=not splittable, columnNameOfCorruptRecord="text"
    )
    split_offset = col("_metadata.file_block_start").alias("split")
    return records.select(
        _file_path_column(),
        split_offset,
        array(*cell_names).alias("cells"),
        text.alias("text"),
    )


def _cell_count(text_column: str) -> Column:
    return regexp_count(concat(lit(","), text_column), lit(rf"\G,{_CELL_PATTERN}"))


def _csv_parse_error(num_columns: Column) -> Column:
    text = col("text")
    # Cheap string checks skip the regexes for most records: those with no quotes or extra commas.
    has_invalid_quotes = text.contains('"') & ~text.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    )
    has_extra_commas = (
        call_function("substring_index", text, lit(","), num_columns) != text
    )
    has_extra_cells = has_extra_commas & (_cell_count("text") > num_columns)
    return when(has_invalid_quotes, "UNCLOSED_QUOTE").when(
        has_extra_cells, "LONG_RECORD"
    )


def _unreadable(error: Column) -> Column:
    record = struct("file", "text", error.alias("fault"))
    return evaluate_once(when(error.isNotNull(), record)).alias(CORRUPT_RECORD_COLUMN)


def _group_by_header(
    spark: SparkSession, path: str, splittable: bool
) -> list[tuple[list[str], DataFrame]]:
    """Group the files at ``path`` by header and return a ``(header, records)`` pair per group."""
    lines = spark.read.text(path).filter(col("_metadata.file_block_start") == 0)
    first_lines = (
        lines.filter(trim("value") != "")
        .select(
            _file_path_column(), "value", monotonically_increasing_id().alias("place")
        )
        .groupBy("file")
        # collect_set makes Spark hash-aggregate over the few files instead of sorting all lines.
        .agg(
            min_by("value", "place").alias("line"), collect_set("file")[0].alias("uri")
        )
    )
    headers = sorted(first_lines.groupBy("line").agg(collect_list("uri")).collect())
    groups = []
    for line, uris in headers:
        header = next(csv.reader([line]))
        paths = path if len(headers) == 1 else list(map(literal_path, uris))
        reader = spark.read.option("header", True)
        groups.append(
            (header, _read_csv_records(reader, paths, len(header), splittable))
        )
    return groups


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_csv_permissive(
    spark: SparkSession, path: str, splittable: bool = False
) -> list[DataFrame]:
    """Read CSV files as string columns plus ``CORRUPT_RECORD_COLUMN``, one DataFrame per header.

    A record with more cells than its header is flagged as LONG_RECORD. One with unbalanced quotes
    is flagged as UNCLOSED_QUOTE and includes every line consumed by the open quote. Short records
    are padded with nulls. Blank or duplicate column names are suffixed with their index.

    Because cells may contain line breaks, each file is read by a single task. If there are no
    multiline values, set ``splittable`` to read large files in parallel.
    """
    dfs = []
    for header, records in _group_by_header(spark, path, splittable):
        lowercase_names = [name.lower() for name in header]
        names = [
            (
                name
                if name and lowercase_names.index(name.lower()) == index
                else f"{name}_{index}"
            )
            for index, name in enumerate(header)
        ]
        cells = [col("cells")[index].alias(name) for index, name in enumerate(names)]
        dfs.append(
            records.select(*cells, _unreadable(_csv_parse_error(lit(len(header)))))
        )
    return dfs


def _empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty."""
    return spark.read.schema(schema).parquet().limit(0)


def _cast_to_schema(
    records: DataFrame,
    cells: list[Column],
    parse_error: Column,
    schema: str,
    required: Sequence[str],
) -> DataFrame:
    """Cast string ``cells`` to ``schema``, flagging failed casts and nulls in required columns."""
    columns, errors = [], [parse_error]
    for cell, field in zip(cells, StructType.fromDDL(schema)):
        value = cell.try_cast(field.dataType)
        is_invalid = (
            value.isNull() if field.name in required else value.isNull() & (cell != "")
        )
        columns.append(value.alias(field.name))
        errors.append(when(is_invalid, f"INVALID_{field.name.upper()}"))
    return records.select(*columns, _unreadable(coalesce(*errors)))


def _read_json_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    lines = reader.text(path).select(_file_path_column(), col("value").alias("text"))
    return lines.filter(trim("text") != "")


def _parse_json_lines(
    lines: DataFrame, schema: str, required: Sequence[str]
) -> DataFrame:
    names = StructType.fromDDL(schema).names
    fields_ddl = ", ".join(f"{name}: string" for name in names)
    # Wrap the line in an array so content after its first value is an error rather than ignored.
    values = from_json(
        concat(lit("["), "text", lit("]")), f"array<struct<{fields_ddl}>>"
    )
    first_value = get("values", 0)
    parse_error = when(first_value.isNull() | (size("values") > 1), "NOT_A_JSON_OBJECT")
    parsed_df = lines.withColumn("values", evaluate_once(values))
    return _cast_to_schema(
        parsed_df, [first_value[name] for name in names], parse_error, schema, required
    )


def read_files_permissive(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str,
    required: Sequence[str] = (),
    splittable: bool = False,
) -> DataFrame:
    """Read files into ``schema``, matching columns by name and adding ``CORRUPT_RECORD_COLUMN``."""
    if file_format == "json":
        return _parse_json_lines(_read_json_lines(spark.read, path), schema, required)
    dfs = [_empty_df(spark, f"{schema}, {_CORRUPT_RECORD_FIELD}")]
    if file_format != "csv":
        return union_by_name([*dfs, spark.read.load(path, file_format, schema)])
    for header, records in _group_by_header(spark, path, splittable):
        cells = [
            (
                col("cells")[header.index(name)]
                if name in header
                else lit(None).cast("string")
            )
            for name in StructType.fromDDL(schema).names
        ]
        dfs.append(
            _cast_to_schema(
                records, cells, _csv_parse_error(lit(len(header))), schema, required
            )
        )
    return union_by_name(dfs)


def split_corrupt_records(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid rows and corrupt records (``file``, ``text``, ``fault``)."""
    is_valid = col(CORRUPT_RECORD_COLUMN).isNull()
    return parsed_df.filter(is_valid).drop(CORRUPT_RECORD_COLUMN), parsed_df.filter(
        ~is_valid
    ).select(f"{CORRUPT_RECORD_COLUMN}.*")


def _fail_on_corrupt_records(parsed_df: DataFrame) -> DataFrame:
    record = col(CORRUPT_RECORD_COLUMN)
    error_message = format_string(
        "%s in %s: %.200s", record["fault"], record["file"], record["text"]
    )
    is_valid = when(record.isNull(), True).otherwise(raise_error(error_message))
    return parsed_df.filter(is_valid).drop(CORRUPT_RECORD_COLUMN)


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str,
    splittable: bool = False,
) -> DataFrame:
    """Read files like ``read_files_permissive``, but fail on any corrupt record."""
    if file_format == "parquet":
        return spark.read.load(path, file_format, schema)
    return _fail_on_corrupt_records(
        read_files_permissive(spark, path, schema, file_format, splittable=splittable)
    )


def read_csv_strict(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Union the results of ``read_csv_permissive``, failing on any corrupt record."""
    dfs = read_csv_permissive(spark, path, splittable) or [
        _empty_df(spark, _CORRUPT_RECORD_FIELD)
    ]
    return _fail_on_corrupt_records(union_by_name(dfs))


def read_written_csv(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read the output of ``write_csv``, skipping the validation that external files need."""
    return spark.read.options(**_CSV_READ_OPTIONS).csv(
        folder,
        schema,
        header=True,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's name (``file``) and full content (``text``), including empty files."""

    def extract_file_name(uri: Column) -> Column:
        return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))

    # Spark lists empty files but returns no rows for them. File sizes are known without reading.
    binary_df = spark.read.load(folder, "binaryFile")
    file_name = extract_file_name(col("_metadata.file_path")).alias("file")
    all_files_df = spark.createDataFrame(
        pa.table({"uri": pa.array(binary_df.inputFiles(), pa.string())})
    )
    empty_files_df = all_files_df.select(extract_file_name(col("uri"))).subtract(
        binary_df.select(file_name)
    )
    text_df = binary_df.select(file_name, col("content").cast("string").alias("text"))
    return text_df.union(empty_files_df.withColumn("text", lit("")))


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str,
    splittable: bool = False,
) -> DataFrame:
    """Stream records from files arriving anywhere under ``folder``, for use with ``parse_batch``."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if file_format == "csv":
        return _read_csv_records(
            reader, folder, len(StructType.fromDDL(schema)), splittable
        )
    if file_format == "json":
        return _read_json_lines(reader, folder)
    return reader.load(folder, file_format, schema)


def parse_batch(
    records: DataFrame, schema: str, file_format: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse a micro-batch of JSON or CSV records to match ``read_files_permissive`` output."""
    if file_format == "json":
        return _parse_json_lines(records, schema, required)
    position = struct("split", monotonically_increasing_id())
    indexed_df = materialize(records.withColumn("place", position))
    first_record = min_by(struct("place", "cells", "text"), "place").alias("header")
    headers_df = (
        indexed_df.groupBy("file")
        .agg(first_record)
        .withColumn("width", _cell_count("header.text"))
    )
    data_df = indexed_df.join(materialize(headers_df), "file").filter(
        "place != header.place"
    )
    cells = [
        get("cells", array_position("header.cells", name).cast("int") - 1)
        for name in StructType.fromDDL(schema).names
    ]
    return _cast_to_schema(
        data_df, cells, _csv_parse_error(col("width")), schema, required
    )


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``df`` to a new or empty ``folder`` and return the row count."""
    if list_names(df.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    options = _WRITE_OPTIONS.get(file_format, {})
    observed_df.write.save(folder, file_format, "append", list(partition_by), **options)
    return observation.get["rows"]


def write_csv(df: DataFrame, folder: str) -> int:
    """Write ``df`` as CSV files with a header and return the row count."""
    return write_files(df, folder, "csv")
