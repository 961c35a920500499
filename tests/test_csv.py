"""Test CSV files and uploads using lossless round trips and Python's ``csv`` module as a reference.

The random and deliberately malformed inputs are synthetic.
"""

import csv
import io
import random
from pathlib import Path

import pytest

from haulsight.jobs.queries import clean_uploads_job
from haulsight.plans.feed import queries, uploads
from haulsight.plans.feed.kpis import REPORT_COLUMNS
from haulsight.plans.feed.quality import FEED_COLUMNS
from haulsight.session import with_settings
from haulsight.sources.csv_text import parse_documents
from haulsight.sources.formats import FORMATS, read_files, read_csv_strict, write_files
from haulsight.sources.tables import RAW_SHIPMENTS, SHIPMENT_UPLOADS
from tests.support import (
    AS_OF,
    assert_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    run_spec,
    write_table,
)


def parse_csv(text):
    """Parse CSV text into (header, records), or return None if it is unreadable."""
    if text is None:
        return None
    # Append a sentinel line, which merges into the previous record only if a quote is unclosed.
    text_with_sentinel = text.removeprefix("\N{BYTE ORDER MARK}") + "\nEND"
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(text_with_sentinel, newline=""))
    )
    if last_row != ["END"] or not rows or max(map(len, rows)) > len(rows[0]):
        return None
    return rows[0], rows[1:]


def map_to_feed_columns(header, record):
    values_by_column = dict(reversed(list(zip(header, record))))
    return [values_by_column.get(name) or None for name in FEED_COLUMNS]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(spark, data_dir):
    upload_rows = collect_sorted_rows(
        SHIPMENT_UPLOADS.load(spark, data_dir), "upload_id", "content"
    )
    return {upload_id: parse_csv(content) for upload_id, content in upload_rows}


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_round_trip_preserves_all_values(spark, tmp_path, file_format):
    rng = random.Random(1)
    tokens = ["a", ",", '"', "\\", "\n", "\r", "\r\n", " ", "\t", "#", "é", "😀"]
    rows = [
        (
            n,
            timestamp_at(2.5, microseconds=n),
            *["".join(rng.choices(tokens, k=n % 5)) for _ in range(2)],
            None,
        )
        for n in range(2000)
    ]
    schema = "id bigint, time timestamp_ntz, a string, b string, c string"
    assert write_files(
        create_df(spark, schema, rows), f"{tmp_path}/out", file_format
    ) == len(rows)
    assert_rows(read_files(spark, f"{tmp_path}/out", schema, file_format), rows)


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    Path(tmp_path, "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_files(spark.range(1), str(tmp_path))
    assert Path(tmp_path, "notes.txt").read_text() == "keep"


def test_splittable_file_is_read_into_multiple_partitions(spark, tmp_path):
    Path(tmp_path, "one.csv").write_text("a,b\n" + '1,"x, ""y"""\n' * 1000)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv_strict(spark, str(tmp_path), splittable=True)
        assert df.rdd.getNumPartitions() > 10
        assert_rows(df, [("1", 'x, "y"')] * 1000)


def test_maps_columns_by_header_per_file(spark, tmp_path):
    Path(tmp_path, "one.csv").write_text("a,b\n1,2\n")
    Path(tmp_path, "two.csv").write_text("c,b,a\n5,4,3\n")
    assert_rows(
        read_csv_strict(spark, str(tmp_path)).select(*"abc"),
        [("1", "2", None), ("3", "4", "5")],
    )


def test_parser_matches_python_csv_on_random_documents(spark):
    rng = random.Random(2)
    tokens = ["a", "b c", ",", ",", '"', '""', '"x,\ny"', "\n", "\r\n", "\\", "😀"]
    texts = [
        rng.choice(["", "h,i,j,k\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    parsed_df = parse_documents(create_df(spark, "text string", zip(texts)), "text")
    for row in parsed_df.collect():
        assert (None if row.fault else (row.header, row.records)) == parse_csv(
            row.text
        ), repr(row.text)


def test_preserves_large_fields_and_bare_carriage_returns(spark):
    text = 'shipment_id,carrier\n"' + 'x""' * 200_000 + '",a\rb\n'
    parsed_df = uploads.parse_uploads(
        create_df(spark, "upload_id bigint, content string", [(1, text)])
    )
    rows = collect_sorted_rows(
        uploads.extract_uploaded_records(parsed_df), "shipment_id", "carrier"
    )
    assert rows == [('x"' * 200_000, "a\rb")]


def test_maps_columns_by_header_per_upload(spark, data_dir, documents, caplog):
    expected = [
        (upload_id, row_number, *map_to_feed_columns(document[0], record))
        for upload_id, document in documents.items()
        if document
        for row_number, record in enumerate(document[1], 1)
    ]
    assert_rows(queries.read_uploaded_csv(spark, data_dir), expected)
    assert "UNCLOSED_QUOTE" in caplog.text
    unreadable_ids = [
        (upload_id,) for upload_id, document in documents.items() if not document
    ]
    assert (
        collect_sorted_rows(queries.unreadable_uploads(spark, data_dir), "upload_id")
        == unreadable_ids
    )


def test_report_input_validation_returns_first_matching_status(
    spark, data_dir, documents
):
    def validate_document(document):
        if not document:
            return "unreadable", None, None
        header, records = document
        missing = ";".join(name for name in REPORT_COLUMNS if name not in header)
        return (
            "missing_columns" if missing else "ok" if records else "no_rows",
            missing,
            len(records),
        )

    expected = [
        (upload_id, *validate_document(document))
        for upload_id, document in documents.items()
    ]
    assert_rows(queries.check_report_inputs(spark, data_dir), expected)


def test_uploads_use_feed_validation_rules(spark, data_dir, documents, tmp_path):
    upload_rows = [
        (
            upload_id,
            "delay_days" in document[0],
            map_to_feed_columns(document[0], record),
        )
        for upload_id, document in documents.items()
        if document
        for record in document[1]
    ]
    feed_rows = [
        (line_id, AS_OF, *values) for line_id, (_, _, values) in enumerate(upload_rows)
    ]
    write_table(RAW_SHIPMENTS.path(str(tmp_path)), RAW_SHIPMENTS, feed_rows)
    counts_by_upload = {upload_id: [0, 0] for upload_id in documents}
    for line_id, reasons in run_spec(
        str(tmp_path), "tag_rejections", "line_id, rejection_reasons"
    ):
        upload_id, has_delay, _ = upload_rows[line_id]
        counts_by_upload[upload_id][
            reasons != ("" if has_delay else "INVALID_DELAY")
        ] += 1

    expected = [
        (key, bool(documents[key]), sum(counts), *counts)
        for key, counts in counts_by_upload.items()
    ]
    assert_rows(clean_uploads_job(spark, data_dir).drop("file_name"), expected)
