"""Test warehouse operations end to end through the CLI."""

import pytest

from tests.helpers import (
    make_bill_change,
    write_landing_file,
    collect_sorted_rows,
    write_parquet,
)
from tests.tiny_hospital import PHONE, bill, patient, make_appointment_line
from wardmart.cli import main
from wardmart.sources.schemas import BILLING_FACT


@pytest.fixture
def run(hospital, capsys):
    def run_command(*args):
        main(["--warehouse", hospital.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_deliver_repair_merge_and_refresh(run, hospital, tmp_path):
    landing = tmp_path / "landing"
    write_landing_file(landing, "patients_clean", "new.csv", patient("0", "Cy Late"))
    write_landing_file(
        landing, "billing_clean", "new.csv", bill("B5", "0", 40, "Insurance")
    )
    write_landing_file(
        landing,
        "appointments_clean",
        "new.csv",
        make_appointment_line("A4", "", "0", "D0", "Dr New", ""),
        "cut",
    )
    assert run("list", "--landing", landing).count("new.csv") == 3
    assert "PARTIALLY_LOADED" in run(
        "deliver", "--landing", landing, "--mode", "resolve"
    )
    assert collect_sorted_rows(hospital.read("fact_appointment"))[-1][:4] == (
        6,
        "A4",
        3,
        4,
    )
    assert collect_sorted_rows(hospital.read("fact_billing"), "bill_id", "patient_key")[
        3
    ] == ("B4", 3)
    assert "|fact_appointment|false   |1 " in run("repair")

    schema = BILLING_FACT.change_schema()
    write_parquet(
        tmp_path / "batch/1.parquet", [make_bill_change(1, "DELETE", "B2")], schema
    )
    assert "DELETED" in run(
        "drift", "--fact", "fact_billing", "--changes", tmp_path / "batch"
    )
    run(
        "merge",
        "--fact",
        "fact_billing",
        "--changes",
        tmp_path / "batch",
        "--mode",
        "mirror",
    )
    change_log = [
        make_bill_change(2, "INSERT", "B4", 20),
        make_bill_change(2, "INSERT", "B6", patient_id="10"),
    ]
    write_parquet(tmp_path / "log/1.parquet", change_log, schema)
    write_parquet(
        tmp_path / "log/_temporary/2.parquet",
        [make_bill_change(3, "INSERT", "B4")],
        schema,
    )
    run("refresh", "--billing-changes", tmp_path / "log", "--resolve")
    run("cluster")
    run("compact")

    assert collect_sorted_rows(
        hospital.read("fact_billing"), "bill_id", "patient_key", "net_amount"
    ) == [
        ("B1", 2, 10),
        ("B3", 2, 30),
        ("B4", 3, 20),
        ("B5", 3, 40),
        ("B6", 1, None),
    ]
    assert collect_sorted_rows(
        hospital.read("kpi_insurance_mix"), "revenue_percentage"
    ) == [(50.0,), (50.0,)]


def test_captured_export_is_applied_to_fact_table_exactly_once(run, hospital, tmp_path):
    appointment_line = make_appointment_line(
        "A9", "2026-02-01", "2", "D1", "Dr Orn", "Scheduled"
    )
    export_dir = write_landing_file(
        tmp_path / "export", "", "everything.csv", appointment_line
    )
    assert "appointments" in run(
        "list", "--landing", export_dir, "--files", "appointments_clean=e.*"
    )
    assert "INSERT" in run("capture", "--export", export_dir)
    assert "INSERT" not in run("capture", "--export", export_dir)
    run("refresh")
    assert collect_sorted_rows(
        hospital.read("fact_appointment"), "appt_key", "appt_id"
    )[4:] == [
        (5, "A3"),
        (6, "A9"),
    ]


def test_sql_is_masked_unless_run_as_admin(run):
    assert PHONE not in run("sql", "SELECT phone FROM dim_patient")
    assert PHONE in run("sql", "SELECT phone FROM dim_patient", "--role", "ADMIN_ROLE")
