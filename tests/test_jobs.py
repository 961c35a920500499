"""Tests for batch job outputs, input validation and reruns. All rows are synthetic."""

import json
from datetime import date

import pytest

from haulsight.cli import JOBS, STREAMS, main
from haulsight.jobs import cleaning, holding, incremental, registration, reporting
from haulsight.plans.feed.kpis import UnusableInput
from haulsight.sources import tables
from tests.support import (
    AS_OF,
    assert_rows,
    timestamp_at,
    read_csv_rows,
    make_feed_row,
    collect_sorted_rows,
    stopped_at,
    stored,
    write_table,
)

FEED = """\
cost_usd,shipment_id,carrier,status,carrier_email,origin,destination,est_delivery,delay_days,no.te
300.00, A1 ,ACME,Delivered,ops@acme.example,Avon,Bree,2025-01-05,0,"two
lines, ""quoted"" \\"
150.50,A2,ACME,delivered,ops@acme.example,Avon,Bree,2025-1-6,0,
N/A,A3,ACME,in_transit,ops@acme.example,Bree,Avon,2025-03-31,3,
20,,BOLT,delivered,nobody,Cray,Dale,2025-04-01,-1,
75.25,B1,BOLT,in_transit,desk@bolt.example,Cray,Dale,2025-01-09,5.5,
"""


@pytest.fixture
def feed_file(tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(FEED)
    return path


def test_cli_cleans_feed_and_writes_report(spark, feed_file, tmp_path, capsys):
    cleaned_dir = tmp_path / "cleaned"
    report_dir = tmp_path / "report"
    main(
        [
            "job",
            "clean-shipments",
            f"--source={feed_file}",
            f"--output={cleaned_dir}",
            "--as-of=2025-03-31",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {
        "total_count": 5,
        "clean_count": 4,
        "rejected_count": 1,
        "unreadable_count": 0,
    }
    assert read_csv_rows(cleaned_dir / "clean", "shipment_id", "no.te")[0] == (
        "A1",
        'two\nlines, "quoted" \\',
    )
    assert read_csv_rows(cleaned_dir / "rejected", "rejection_reasons") == [
        ("MISSING_SHIPMENT_ID;INVALID_EMAIL;FUTURE_DELIVERY_DATE;NEGATIVE_DELAY",)
    ]

    main(
        [
            "job",
            "operations-report",
            f"--source={cleaned_dir}/clean",
            f"--output={report_dir}",
            "--top-n=2",
        ]
    )
    assert read_csv_rows(report_dir / "carriers", "carrier", "avg_cost_per_ship") == [
        ("ACME", "225.25"),
        ("BOLT", "75.25"),
    ]
    assert read_csv_rows(report_dir / "flagged", "shipment_id", "delay_days") == [
        ("B1", "5")
    ]
    assert_rows(
        reporting.read_report_lines(spark, str(report_dir)),
        [
            ("overall", 1, "all", 4, 50.0, 2.1, 525.75),
            ("carrier", 1, "ACME", 3, 66.7, 1.0, 450.5),
            ("carrier", 2, "BOLT", 1, 0.0, 5.5, 75.25),
            ("route", 1, "Avon -> Bree", 2, None, 0.0, 450.5),
            ("route", 2, "Bree -> Avon", 1, None, 3.0, 0.0),
            ("flagged", 1, "all", 1, None, None, None),
        ],
    )


def test_every_command_prints_help(capsys):
    for command, functions in (("job", JOBS), ("stream", STREAMS)):
        for function in functions:
            with pytest.raises(SystemExit):
                main([command, function.__name__.replace("_", "-"), "--help"])
            assert function.__doc__.split()[0] in capsys.readouterr().out
    main(["list"])
    assert "carrier_kpis" in capsys.readouterr().out


def test_cli_writes_query_result(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "list_carriers",
            f"--data-dir={awkward_dir}",
            f"--output={tmp_path}",
            "--file-format=csv",
        ]
    )
    assert read_csv_rows(tmp_path / "list_carriers", "code") == [
        ("ACME",),
        ("BOLT",),
        ("IDLE",),
    ]


def test_cleaning_rerun_overwrites_only_its_outputs(spark, feed_file, tmp_path):
    cleaning.clean_shipments(spark, str(feed_file), str(tmp_path), AS_OF)
    feed_file.write_text(
        "shipment_id,carrier_email,est_delivery\r\nC1,a@b.example,2025-01-01\r\n"
    )
    cleaning.clean_shipments(spark, str(feed_file), str(tmp_path), AS_OF)
    assert read_csv_rows(tmp_path / "clean", "shipment_id") == [("C1",)]
    assert read_csv_rows(tmp_path / "rejected", "shipment_id") == []
    assert feed_file.exists()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "no input"),
        ("", "no input"),
        (FEED.partition("\n")[0], "no rows"),
        (
            "shipment_id,carrier,status,delay_days,cost_usd\nA,B,c,0,1",
            "destination, origin",
        ),
    ],
)
def test_report_rejects_invalid_input_before_writing(
    spark, tmp_path, content, complaint
):
    source = tmp_path / "clean.csv"
    output = tmp_path / "report"
    if content is not None:
        source.write_text(content)
    with pytest.raises(UnusableInput, match=complaint):
        reporting.operations_report(spark, str(source), str(output))
    assert not output.exists()


def test_unreadable_uploads_are_quarantined_intact(spark, tmp_path):
    uploads = [
        (1, timestamp_at(), "good.csv", FEED),
        (2, timestamp_at(), "cut.csv", 'a\n"open'),
        (3, timestamp_at(), "none.csv", None),
    ]
    source = write_table(tmp_path / "uploads", tables.SHIPMENT_UPLOADS, uploads)
    cleaning.clean_uploads(spark, source, str(tmp_path), AS_OF)
    assert stored(spark, tmp_path / "unreadable", "upload_id", "content", "fault") == [
        (2, 'a\n"open', "UNCLOSED_QUOTE"),
        (3, None, "NO_CONTENT"),
    ]
    assert read_csv_rows(tmp_path / "rejected", "upload_id", "record_no") == [
        ("1", "4")
    ]


def test_daily_close_resumes_and_restates_only_affected_days(spark, tmp_path):
    loads = tmp_path / "loads"
    output = tmp_path / "close"

    def run_daily_close():
        return incremental.daily_close(spark, str(loads), str(output), AS_OF, "parquet")

    write_table(
        loads / "1",
        tables.RAW_SHIPMENTS,
        [make_feed_row(1, day=1), make_feed_row(2, day=2)],
    )
    run_daily_close()
    unaffected_files = set((output / "summaries" / "feed_date=2025-03-02").iterdir())

    late_rows = [make_feed_row(3, day=1, cost_usd="50"), make_feed_row(4, None, day=2)]
    write_table(loads / "2", tables.RAW_SHIPMENTS, late_rows)
    with stopped_at("quality"):
        run_daily_close()
    assert run_daily_close() == {
        "loads_applied": 1,
        "unreadable": 0,
        "days_restated": 1,
    }
    assert run_daily_close() == {
        "loads_applied": 0,
        "unreadable": 0,
        "days_restated": 0,
    }

    summaries_df = incremental.read_daily_summaries(spark, str(output))
    assert collect_sorted_rows(
        summaries_df, "feed_date", "total_shipments", "total_revenue"
    ) == [
        (date(2025, 3, 1), 2, 150.0),
        (date(2025, 3, 2), 1, 100.0),
    ]
    assert (
        set((output / "summaries" / "feed_date=2025-03-02").iterdir())
        == unaffected_files
    )
    assert stored(spark, output / "rejected", "line_id") == [(4,)]


def test_daily_close_archives_replaced_summaries(spark, tmp_path):
    loads = tmp_path / "loads"
    output = tmp_path / "close"
    for line_id, load_name in enumerate(["first load", "second = 100%"]):
        write_table(
            loads / load_name, tables.RAW_SHIPMENTS, [make_feed_row(line_id, day=1)]
        )
        incremental.daily_close(spark, str(loads), str(output), AS_OF, "parquet")

    (archive_dir,) = (output / "summaries" / "_replaced").iterdir()
    assert stored(spark, archive_dir, "total_shipments") == [(1,)]
    assert stored(spark, output / "summaries", "total_shipments") == [(2,)]


def test_interrupted_upsert_preserves_table_and_completes_on_rerun(spark, tmp_path):
    loads = tmp_path / "loads"
    output = str(tmp_path / "state")
    current_table = incremental.current_shipments(spark, output)

    def run_upsert():
        incremental.upsert_shipments(spark, str(loads), output, AS_OF, "parquet")

    write_table(
        loads / "1",
        tables.RAW_SHIPMENTS,
        [make_feed_row(1, "A", day=5), make_feed_row(2, "B", day=5)],
    )
    run_upsert()
    second_load = [
        make_feed_row(3, "A", day=4),
        make_feed_row(4, "B", day=5),
        make_feed_row(5, "A", day=6, cost_usd="-1"),
    ]
    write_table(loads / "2", tables.RAW_SHIPMENTS, second_load)
    with stopped_at("current"):
        run_upsert()
    assert collect_sorted_rows(current_table.read(), "shipment_id", "line_id") == [
        ("A", 1),
        ("B", 2),
    ]
    run_upsert()
    assert collect_sorted_rows(current_table.read(), "shipment_id", "line_id") == [
        ("A", 1),
        ("B", 4),
    ]
    assert stored(spark, f"{output}/rejected", "line_id", "rejection_reasons") == [
        (5, "INVALID_COST")
    ]


def test_registration_is_idempotent_after_interruption(spark, tmp_path):
    requests = [
        (1, timestamp_at(), "NEW", "nobody", "Avon", "Bree", 5.0),
        (2, timestamp_at(), "NEW", " acme", "Avon", "Bree", 6.0),
        (3, timestamp_at(), "NEW", "ACME", "Avon", "Bree", 7.0),
        (4, timestamp_at(), "OLD", "ACME", "Avon", "Bree", 8.0),
    ]
    seed_row = ("OLD", "ACME", "delayed", "Avon", "Bree", 1.0, timestamp_at(-9))
    paths = {
        "requests": write_table(
            tmp_path / "requests", tables.CREATE_REQUESTS, requests * 2
        ),
        "carriers": write_table(
            tmp_path / "carriers", tables.CARRIERS, [("ACME", "Acme", 2)]
        ),
        "seed": write_table(tmp_path / "seed", tables.SHIPMENT_REGISTRY, [seed_row]),
        "registry": str(tmp_path / "registry"),
    }
    registry = registration.open_registry(spark, paths["registry"], paths["seed"])
    with stopped_at("shipments"):
        registration.register_shipments(spark, **paths)
    assert registration.register_shipments(spark, **paths)["created"] == 1
    assert not any(registration.register_shipments(spark, **paths).values())

    assert_rows(
        registry.shipments(),
        [seed_row, ("NEW", "ACME", "pending", "Avon", "Bree", 6.0, timestamp_at())],
    )
    assert collect_sorted_rows(
        registry.refused(), "request_id", "outcome", "rejection_reasons"
    ) == [
        (1, "invalid", "INVALID_CARRIER"),
        (3, "duplicate", ""),
        (4, "duplicate", ""),
    ]


def test_upload_without_delay_column_does_not_lower_mean_delay(spark, tmp_path):
    header = "shipment_id,carrier,carrier_email,origin,destination,est_delivery"
    row = "A,ACME,a@b.example,Avon,Bree,2025-01-01"
    uploads = [
        (1, timestamp_at(), "a", f"{header},delay_days\n{row},4"),
        (2, timestamp_at(), "b", f"{header}\n{row}"),
    ]
    source = write_table(tmp_path / "uploads", tables.SHIPMENT_UPLOADS, uploads)
    cleaning.clean_uploads(spark, source, str(tmp_path), AS_OF)
    reporting.operations_report(
        spark, f"{tmp_path}/clean", f"{tmp_path}/report", splittable=True
    )
    report_df = reporting.read_report_lines(spark, f"{tmp_path}/report").filter(
        "section != 'flagged'"
    )
    assert (
        collect_sorted_rows(report_df, "shipments", "avg_delay_days") == [(2, 4.0)] * 3
    )


@pytest.mark.parametrize(
    "options, found, missing",
    [
        ([], "ABC", ""),
        (["--status=Delayed"], "AB", ""),
        (["--status=delayed", "--carrier=bolt"], "B", ""),
        (["--ids", "C", "a"], "C", "a"),
    ],
)
def test_cli_registry_extract_filters_and_looks_up_ids(
    spark, tmp_path, options, found, missing
):
    shipments = [
        ("A", "ACME", "delayed"),
        ("B", "BOLT", "delayed"),
        ("C", "BOLT", "pending"),
    ]
    rows = [(*shipment, "Avon", "Bree", 1.0, timestamp_at()) for shipment in shipments]
    seed = write_table(tmp_path / "seed", tables.SHIPMENT_REGISTRY, rows)
    registration.open_registry(spark, f"{tmp_path}/stored", seed)
    main(
        [
            "job",
            "registry-extract",
            f"--registry={tmp_path}/stored",
            f"--output={tmp_path}",
            *options,
        ]
    )
    assert (
        "".join(
            shipment_id or ""
            for (shipment_id,) in stored(spark, tmp_path / "answers", "shipment_id")
        )
        == found
    )
    assert stored(spark, tmp_path / "not_found", "asked_id") == list(zip(missing))


def test_held_row_is_released_exactly_once_despite_interruption(spark, tmp_path):
    def run_release(day, *rows):
        source = write_table(tmp_path / f"day{day}", tables.RAW_SHIPMENTS, rows)
        return holding.release_held_rows(
            spark, source, str(tmp_path), date(2025, 3, day), "parquet"
        )

    first_load = [
        make_feed_row(day, est_delivery=f"2025-03-0{day}") for day in (1, 2, 9)
    ]
    first_load.append(make_feed_row(4, None, est_delivery="2025-03-02"))
    assert run_release(1, *first_load) == {
        "clean": 1,
        "released": 0,
        "held": 2,
        "rejected": 1,
        "unreadable": 0,
    }
    with stopped_at("held"):
        run_release(2)
    run_release(3)
    run_release(1, *first_load)
    assert collect_sorted_rows(
        holding.read_validated_rows(spark, str(tmp_path)),
        "line_id",
        "state",
        "cleared_on",
    ) == [
        (1, "clean", date(2025, 3, 1)),
        (2, "released", date(2025, 3, 2)),
        (4, "rejected", None),
        (9, "held", None),
    ]
