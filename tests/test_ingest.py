"""Test file ingestion from a landing folder. All records, valid and malformed, are synthetic."""

import gzip

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    collect_multiset,
    write_landing_file,
    collect_sorted_rows,
    interrupt_next_write,
)
from wardmart.jobs.load import reload_staging
from wardmart.sources.inputs import read_input
from wardmart.sources.landing import (
    UNMATCHED_FEED,
    list_files,
    number_lines,
    read_lines,
    restore_files,
    restore_flat_files,
)
from wardmart.sources.schemas import APPOINTMENTS, LANDING_LINES
from wardmart.streaming.ingest import ingest_pending, start_ingest
from wardmart.warehouse import REJECTED_LINES

FEED = APPOINTMENTS.name


def make_appointment_line(appt_id):
    return f'{appt_id},2026-01-05,1,D1,"Vale, ""Doc""",,"",Completed'


def read_staged_ids(warehouse):
    return [
        appt_id
        for (appt_id,) in collect_sorted_rows(
            warehouse.read(APPOINTMENTS.table), "appt_id"
        )
    ]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing 100% é"
    folder.mkdir()
    return str(folder)


def test_loads_valid_records_and_quarantines_malformed_lines_with_location(
    warehouse, landing
):
    write_landing_file(
        landing,
        FEED,
        "mixed +1.csv",
        make_appointment_line(1),
        "",
        make_appointment_line(2) + ",",
        '"cut',
        make_appointment_line(1),
    )
    write_landing_file(landing, FEED, "header.csv")
    write_landing_file(landing, FEED, "semicolons.csv", "3;4")
    write_landing_file(landing, "lab", "lab.csv", make_appointment_line(5))

    assert collect_sorted_rows(ingest_pending(warehouse, landing)) == [
        ("header.csv", FEED, 0, 0, 0, "LOADED"),
        ("lab.csv", "lab", 1, 0, 1, "LOAD_FAILED"),
        ("mixed +1.csv", FEED, 5, 2, 3, "PARTIALLY_LOADED"),
        ("semicolons.csv", FEED, 1, 0, 1, "LOAD_FAILED"),
    ]
    expected_row = (
        "mixed +1.csv",
        "1",
        "2026-01-05",
        "1",
        "D1",
        'Vale, "Doc"',
        None,
        None,
        "Completed",
    )
    assert collect_sorted_rows(warehouse.read(APPOINTMENTS.table)) == [
        expected_row,
        expected_row,
    ]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "file_name", "line_no", "reason"
    ) == [
        ("lab.csv", 2, "UNKNOWN_FEED"),
        ("mixed +1.csv", 3, "TOO_FEW_FIELDS"),
        ("mixed +1.csv", 4, "TOO_MANY_FIELDS"),
        ("mixed +1.csv", 5, "BAD_QUOTING"),
        ("semicolons.csv", 2, "TOO_FEW_FIELDS"),
    ]


def test_handles_gzip_crlf_and_blank_header(warehouse, landing):
    write_landing_file(landing, FEED, "plain.csv", make_appointment_line(1))
    with gzip.open(f"{landing}/{FEED}/packed.csv.gz", "wb") as file:
        file.write(
            f"\r\n{make_appointment_line(2)}\r\n{make_appointment_line(3)}".encode()
        )
    reload_staging(warehouse, landing, [APPOINTMENTS])
    staged_df = warehouse.read(APPOINTMENTS.table)
    assert collect_sorted_rows(staged_df, "appt_id", "status") == [
        (appt_id, "Completed") for appt_id in "123"
    ]


def test_lines_round_trip_through_multipart_writes_and_input_splits(
    spark, sample_tables, scratch, configure, tmp_path
):
    archived_df = read_input(spark, str(sample_tables / "sf0.01"), LANDING_LINES)
    landing = str(tmp_path / "landing")
    restore_files(archived_df.repartition(5), landing, lines_per_part=150)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    columns = ("feed", "file_name", "line_no", "line_text")
    restored_df = number_lines(read_lines(spark, landing), scratch).lines
    assert collect_multiset(restored_df, *columns, "landed_at") == collect_multiset(
        archived_df, *columns, "landed_at"
    )

    flat_dir = tmp_path / "flat"
    restore_flat_files(archived_df, str(flat_dir), lines_per_part=150)
    restored_df = number_lines(read_lines(spark, str(flat_dir)), scratch).lines
    assert collect_multiset(restored_df, *columns) == collect_multiset(
        archived_df, *columns
    )
    assert all(path.is_file() for path in flat_dir.iterdir())


def test_files_in_flat_folder_are_routed_to_feeds_by_name(warehouse, landing):
    for appt_id, file_name in enumerate(
        ["appointments_clean.csv", "bookings.csv", "notes.txt"]
    ):
        write_landing_file(landing, "", file_name, make_appointment_line(appt_id))
    assert collect_sorted_rows(
        ingest_pending(warehouse, landing), "file_name", "feed", "rows_loaded"
    ) == [
        ("appointments_clean.csv", FEED, 1),
        ("bookings.csv", UNMATCHED_FEED, 0),
        ("notes.txt", UNMATCHED_FEED, 0),
    ]
    for _ in range(2):
        ingest_pending(warehouse, landing, {FEED: r".*\.csv"})
    assert read_staged_ids(warehouse) == ["0", "1"]
    assert warehouse.read(REJECTED_LINES).isEmpty()


def test_list_files_reports_sizes_in_bytes(spark, landing):
    write_landing_file(landing, FEED, "2026/é.csv", "é")
    assert collect_sorted_rows(
        list_files(spark, landing), "feed", "file_name", "size_bytes"
    ) == [(FEED, "2026/é.csv", len("header\né\n".encode()))]


def test_ingest_is_idempotent_across_load_methods_and_folders(
    warehouse, landing, tmp_path
):
    reload_staging(
        warehouse,
        write_landing_file(landing, FEED, "a.csv", make_appointment_line(1)),
        [APPOINTMENTS],
    )
    ingest_pending(
        warehouse, write_landing_file(landing, FEED, "b.csv", make_appointment_line(2))
    )
    ingest_pending(warehouse, landing)
    report_df = ingest_pending(
        warehouse,
        write_landing_file(
            tmp_path / "elsewhere", FEED, "b.csv", make_appointment_line(2)
        ),
    )
    assert read_staged_ids(warehouse) == ["1", "2"]
    assert collect_sorted_rows(report_df, "file_name", "rows_loaded") == [
        ("a.csv", 1),
        ("b.csv", 1),
    ]


@pytest.mark.parametrize("table", [APPOINTMENTS.table, "load_history"])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, landing, monkeypatch, table
):
    write_landing_file(landing, FEED, "a.csv", make_appointment_line(1), "damaged")
    interrupt_next_write(monkeypatch, table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_pending(warehouse, landing)
    ingest_pending(
        warehouse, write_landing_file(landing, FEED, "b.csv", make_appointment_line(2))
    )
    assert read_staged_ids(warehouse) == ["1", "2"]
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES), "line_text") == [
        ("damaged",)
    ]


def test_streaming_ingest_picks_up_new_files(warehouse, landing, tmp_path):
    query = start_ingest(warehouse, landing, every="1 second")
    try:
        write_landing_file(tmp_path / "upload", FEED, "a.csv", make_appointment_line(1))
        (tmp_path / "upload" / FEED).rename(f"{landing}/{FEED}")
        # The first call may return after a trigger that listed the folder before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_staged_ids(warehouse) == ["1"]
