"""Parse CSV documents stored in a column, each with its own header.

Spark's CSV reader applies one header to all files and cannot report which file has an unclosed
quote, so documents are parsed with regular expressions instead. No step requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    exists,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.rules import holds

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
_LINE_PATTERN = rf"\G{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+(?:\r?\n|\z)"


def _unquote(cell: Column) -> Column:
    quoted_text = regexp_extract(cell, rf'\A"({_QUOTED_TEXT_PATTERN})"', 1)
    suffix = regexp_replace(cell, rf'\A"{_QUOTED_TEXT_PATTERN}"', "")
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _cells(line: Column) -> Column:
    cells = regexp_extract_all(concat(lit(","), line), lit(rf"\G,({_CELL_PATTERN})"), 1)
    return transform(cells, _unquote)


def parse_documents(df: DataFrame, column: str) -> DataFrame:
    """Parse each document, adding ``header``, ``records`` (arrays of cells) and ``fault``.

    ``fault`` is null if parsing succeeds. Otherwise it is NO_CONTENT, UNCLOSED_QUOTE,
    NO_HEADER or LONG_RECORD, and the other two columns are null. A byte-order mark and empty
    lines are skipped.
    """
    text = col("_text")
    lines = col("_lines")
    rows = col("_rows")
    header = get(rows, 0)
    non_empty_lines = F.filter(lines, lambda line: ~line.isin("", "\n", "\r\n"))
    error_code = (
        when(text.isNull(), "NO_CONTENT")
        .when(array_join(lines, "") != text, "UNCLOSED_QUOTE")
        .when(header.isNull(), "NO_HEADER")
        .when(holds(exists(rows, lambda row: size(row) > size(header))), "LONG_RECORD")
    )
    is_valid = col("fault").isNull()
    return (
        df.withColumn("_text", regexp_replace(column, "\\A\ufeff", ""))
        .withColumn("_lines", regexp_extract_all(text, lit(_LINE_PATTERN), 0))
        .withColumn("_rows", transform(non_empty_lines, _cells))
        .withColumn("fault", evaluate_once(error_code))
        .select(
            *df.columns,
            "fault",
            when(is_valid, header).alias("header"),
            when(is_valid, F.slice(rows, 2, size(rows))).alias("records"),
        )
    )


def explode_records(
    documents: DataFrame, keep_columns: Sequence[str], csv_columns: Sequence[str]
) -> DataFrame:
    """Explode the output of ``parse_documents`` into one row per record.

    The result has ``keep_columns``, a 1-based ``record_no``, then ``csv_columns``. Each CSV column
    resolves to the first exact match in the header. Missing columns, cells missing from a short
    record and empty cells are null.
    """
    column_indices = array(
        *[(array_position("header", name) - 1).cast("int") for name in csv_columns]
    )
    records = documents.withColumn("_places", column_indices).select(
        *keep_columns, "_places", posexplode("records").alias("_index", "_cells")
    )
    cells = [
        nullif(get("_cells", col("_places")[index]), lit("")).alias(name)
        for index, name in enumerate(csv_columns)
    ]
    return records.select(
        *keep_columns, (col("_index") + 1).cast("bigint").alias("record_no"), *cells
    )
