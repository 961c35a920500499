"""Tests for handling malformed input files. All inputs are synthetic and deliberately corrupted."""

import json
from pathlib import Path

import pytest

from haulsight.cli import main
from haulsight.functions.json_values import parse_json, with_parser_limit
from haulsight.jobs import cleaning, incremental, reporting
from haulsight.sources import outputs
from haulsight.sources.formats import NULL_MARKER, read_csv_strict
from haulsight.sources.quarantine import get_quarantine_table
from haulsight.streaming import feed
from tests.support import (
    AS_OF,
    assert_rows,
    read_csv_rows,
    make_feed_row,
    create_df,
    collect_sorted_rows,
    stored,
)

HEADER = ",".join(make_feed_row(0))


def line(line_id, **overrides):
    return ",".join(
        map(str, make_feed_row(line_id, f"S{line_id}", **overrides).values())
    )


LONG = line(2, cost_usd="12,500.00")
UNCLOSED_QUOTE_LINES = "\n".join([line(4, cost_usd='"100'), line(5), line(6)])
MISPAIRED_QUOTE_LINES = "\n".join(
    [line(7, origin='"Avon'), line(8), line(9, origin='"Bree"')]
)
MALFORMED_CSV_RECORDS = [
    (LONG, "LONG_RECORD"),
    (UNCLOSED_QUOTE_LINES, "UNCLOSED_QUOTE"),
    (MISPAIRED_QUOTE_LINES, "UNCLOSED_QUOTE"),
]
INVALID_DATE_LINE = line(3, feed_date="oops")


def reverse_fields(record):
    return ",".join(reversed(record.split(",")))


@pytest.fixture
def load(tmp_path):
    load_dir = tmp_path / "loads" / "first"
    load_dir.mkdir(parents=True)
    (load_dir / "one.csv").write_text(
        "\n".join([HEADER, line(1), LONG, INVALID_DATE_LINE, UNCLOSED_QUOTE_LINES])
    )
    (load_dir / "two.csv").write_text(
        "\n".join(["\ufeff" + HEADER, MISPAIRED_QUOTE_LINES, line(10), ""])
    )
    (load_dir / "100% [turned].csv").write_text(
        f"\n{reverse_fields(HEADER)}\n{reverse_fields(line(11))}\n"
    )
    (load_dir / "empty.csv").touch()
    return load_dir


def test_cleaning_accounts_for_all_records_across_header_variants(
    spark, load, tmp_path
):
    assert cleaning.clean_shipments(spark, str(load), str(tmp_path), AS_OF) == {
        "total_count": 7,
        "clean_count": 4,
        "rejected_count": 0,
        "unreadable_count": 3,
    }
    assert sorted(read_csv_rows(tmp_path / "clean", "shipment_id", "cost_usd")) == [
        (shipment_id, "100") for shipment_id in ("S1", "S10", "S11", "S3")
    ]
    assert (
        stored(spark, tmp_path / "unreadable", "text", "fault") == MALFORMED_CSV_RECORDS
    )
    assert (
        reporting.operations_report(spark, str(load), f"{tmp_path}/report")[
            "unreadable"
        ]
        == 3
    )


def test_invalid_feed_date_does_not_block_current_or_next_load(spark, load, tmp_path):
    (load.parent / "second.csv").write_text(f"{HEADER}\n{line(12)}")
    counts = incremental.upsert_shipments(spark, str(load.parent), str(tmp_path), AS_OF)
    assert counts == {"loads_applied": 2, "unreadable": 4}
    current_df = incremental.current_shipments(spark, str(tmp_path)).read()
    assert collect_sorted_rows(current_df, "line_id") == [(1,), (10,), (11,), (12,)]
    quarantined_df = get_quarantine_table(spark, str(tmp_path)).read().drop("file")
    assert_rows(
        quarantined_df,
        [*MALFORMED_CSV_RECORDS, (INVALID_DATE_LINE, "INVALID_FEED_DATE")],
    )


def test_stream_quarantines_same_records_as_batch(spark, load, tmp_path, caplog):
    output = f"{tmp_path}/output"
    feed.clean_shipments(
        spark, str(load), output, f"{tmp_path}/state", AS_OF
    ).awaitTermination()
    clean_df, rejected_df = (
        table.read() for table in feed.cleaned_tables(spark, output)
    )
    assert collect_sorted_rows(clean_df, "line_id", "cost_usd") == [
        (1, "100"),
        (10, "100"),
        (11, "100"),
    ]
    assert rejected_df.isEmpty()
    quarantined_df = get_quarantine_table(spark, output).read().drop("file")
    assert_rows(
        quarantined_df,
        [*MALFORMED_CSV_RECORDS, (INVALID_DATE_LINE, "INVALID_FEED_DATE")],
    )
    assert "4 unreadable records" in caplog.text


@pytest.mark.parametrize("splittable", [False, True])
@pytest.mark.parametrize("surplus", [",", ",3", ",3" * 8, ",3" * 50])
def test_strict_reader_raises_on_extra_fields(spark, tmp_path, surplus, splittable):
    (tmp_path / "one.csv").write_text(f"a,b\n1,2{surplus}\n")
    with pytest.raises(Exception, match=f"LONG_RECORD in .*one.csv: 1,2{surplus}"):
        read_csv_strict(spark, str(tmp_path), splittable).select("a").collect()


def test_strict_reader_normalizes_headers_newlines_and_nulls(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(f'a,,a\r\n"x\r\ny",{NULL_MARKER}\r\n'.encode())
    df = read_csv_strict(spark, str(tmp_path))
    assert df.columns == ["a", "_1", "a_2"]
    assert_rows(df, [("x\ny", None, None)])


PAGE = {
    "shipments": [
        {"id": "A", "events": [{"ts": "2025-03-09T02:00:00Z", "type": "HELD"}]},
        7,
    ]
}
PAGE_JSON_LINE = json.dumps(
    {"page_id": 1, "fetched_at": "2025-03-09T03:00:00", "payload": json.dumps(PAGE)}
)
MALFORMED_JSON_LINES = [
    ('{"page_id": 2, "fetch', "NOT_A_JSON_OBJECT"),
    ("<html>", "NOT_A_JSON_OBJECT"),
    (PAGE_JSON_LINE * 2, "NOT_A_JSON_OBJECT"),
    (json.dumps(PAGE), "INVALID_PAGE_ID"),
    (PAGE_JSON_LINE.replace("2025-03-09T03", "soon"), "INVALID_FETCHED_AT"),
]


def test_cli_ingests_raw_page_files(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    file_contents = {
        "a b+c.json": json.dumps(PAGE, indent=2),
        "cut": '{"a":\r\n',
        "d 0": "",
        "e": "{}",
        "f": " ",
    }
    for name, text in file_contents.items():
        Path(source_dir, name).write_bytes(text.encode())
    main(["job", "ingest-page-files", f"--source={source_dir}", f"--output={tmp_path}"])
    assert read_csv_rows(tmp_path / "shipments", "file", "item_no", "shipment_id") == [
        ("a b+c.json", "0", "A")
    ]
    assert stored(spark, tmp_path / "unparsable", "file", "text") == [
        ("cut", file_contents["cut"])
    ]
    assert stored(
        spark, tmp_path / "files", "file", "verdict", "records", "skipped_items"
    ) == [
        ("a b+c.json", "flattened", 1, 1),
        ("cut", "unparsable", 0, 0),
        ("d 0", "empty", 0, 0),
        ("e", "no_shipments", 0, 0),
        ("f", "empty", 0, 0),
    ]


def test_detects_valid_json_exceeding_spark_parser_limits(spark):
    json_builders = {
        "LONG_TEXT": lambda excess: '["' + "x" * (20_000_000 + excess) + '"]',
        "LONG_NAME": lambda excess: '{"' + "x" * (50_000 + excess) + '": 1}',
        "LONG_NUMBER": lambda excess: "1" * (1000 + excess),
        "DEEP_NESTING": lambda excess: "[" * (999 + excess)
        + '"[\\"["'
        + "]" * (999 + excess),
    }
    rows = [
        (name, excess, build(excess))
        for name, build in json_builders.items()
        for excess in (0, 1)
    ]
    parsed_df, value = parse_json(
        create_df(spark, "name string, over int, text string", rows), "text"
    )
    result_df = with_parser_limit(parsed_df, "text").select(
        "name", "over", value.is_absent(), "parser_limit"
    )
    assert_rows(
        result_df,
        [
            (name, excess, bool(excess), name if excess else None)
            for name, excess, _ in rows
        ],
    )


def test_failed_rerun_preserves_previous_outputs(spark, tmp_path, monkeypatch):
    source = tmp_path / "feed.csv"
    output = tmp_path / "output"
    original_write = outputs.write_files
    source.write_text("\n".join([HEADER, line(1), line(2, cost_usd="-1")]))
    cleaning.clean_shipments(spark, str(source), str(output), AS_OF)

    def fail_on_rejected_write(df, path, file_format):
        if path.endswith("rejected"):
            raise OSError("simulated stop")
        return original_write(df, path, file_format)

    source.write_text("\n".join([HEADER, line(3)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(outputs, "write_files", fail_on_rejected_write)
        cleaning.clean_shipments(spark, str(source), str(output), AS_OF)
    assert [
        read_csv_rows(output / name, "line_id") for name in ("clean", "rejected")
    ] == [[("1",)], [("2",)]]
    assert sorted(path.name for path in output.iterdir()) == [
        "clean",
        "rejected",
        "unreadable",
    ]

    cleaning.clean_shipments(spark, str(source), str(output), AS_OF)
    assert read_csv_rows(output / "clean", "line_id") == [("3",)]
    assert [
        read_csv_rows(backup, "line_id") for backup in output.glob("_replaced/*/clean")
    ] == [[("1",)]]
