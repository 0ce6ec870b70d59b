"""Tests for batch job output, idempotency and failure recovery on a small synthetic dataset."""

import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    Stopped,
    collect_multiset,
    make_bill_change,
    make_dataframe,
    write_landing_file,
    collect_sorted_rows,
    interrupt_next_write,
)
from tests.tiny_hospital import (
    EMAIL,
    PHONE,
    bill,
    land_tiny_hospital,
    patient,
    make_appointment_line,
)
from wardmart import Policy, Warehouse, full_build
from wardmart.jobs import build, delivery, extracts, repair, views
from wardmart.jobs.merge import (
    MergeMode,
    capture_appointments,
    merge_changes,
    record_changes,
)
from wardmart.plans import kpis, privacy, star
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    BILLING,
    BILLING_FACT,
)
from wardmart.streaming.ingest import deliver, ingest_pending
from wardmart.streaming.refresh import start_refresh, stream_change_log

INITIAL_BILLS = [
    (1, "B1", 2, 10),
    (2, "B2", 2, 20),
    (3, "B3", 2, 30),
    (4, "B4", None, 0),
]


def read_bills(warehouse):
    fact_df = warehouse.read("fact_billing")
    return collect_sorted_rows(
        fact_df, "bill_key", "bill_id", "patient_key", "net_amount"
    )


def test_build_publishes_kpis_and_reports_orphans(spark, hospital):
    views.publish_kpis(hospital)
    assert read_bills(hospital) == INITIAL_BILLS
    assert collect_sorted_rows(spark.table("kpi_patient_utilization")) == [
        ("10", "Bo Reed", 0, None, None),
        ("2", "Ann Vale", 12, date(2026, 1, 6), 240),
    ]
    assert collect_sorted_rows(spark.table("kpi_revenue_by_dept")) == [
        ("Eyes", 240, 12, 20.0)
    ]
    assert collect_sorted_rows(spark.table("kpi_dept_appt_summary")) == [
        ("Eyes", 4, 2, 2, 50.0)
    ]
    assert collect_sorted_rows(spark.table("kpi_insurance_mix")) == [
        ("INSURANCE", 1, 10, 16.67),
        ("SELF_PAY", 3, 50, 83.33),
    ]
    assert list(map(tuple, spark.table("kpi_daily_opd_trend").collect())) == [
        (date(2026, 1, 5), 2, 0, 1.0),
        (date(2026, 1, 6), 2, 2, 1.0),
        (None, 1, 0, None),
    ]
    assert collect_sorted_rows(hospital.read("orphans"), "check_name", "record_id") == [
        ("appointment_doctor", "A3"),
        ("appointment_patient", "A3"),
        ("bill_patient", "B4"),
    ]


def test_strict_policy_avoids_double_counting_and_is_persisted(spark, tmp_path):
    policy = Policy(
        2, exclude_quarantined=True, one_row_per_doctor=True, count_once=True
    )
    warehouse = full_build(
        spark, land_tiny_hospital(tmp_path / "in"), str(tmp_path / "out"), policy
    )
    revenue = Decimal("60.40")
    assert collect_sorted_rows(spark.table("kpi_patient_utilization"))[1][2:] == (
        2,
        date(2026, 1, 6),
        revenue,
    )
    assert collect_sorted_rows(spark.table("kpi_revenue_by_dept")) == [
        ("Lab", revenue, 3, 20.13)
    ]
    assert collect_sorted_rows(warehouse.read("billing_error"), "bill_id") == [("B4",)]
    assert Warehouse.open(spark, warehouse.root).policy == policy


def test_rerun_of_interrupted_build_creates_no_duplicates(
    spark, hospital, tmp_path, monkeypatch
):
    initial_report = collect_multiset(build.build_reconciliation_report(hospital))
    landing_dir = land_tiny_hospital(tmp_path / "landing")
    interrupt_next_write(monkeypatch, "billing_master")
    with pytest.raises(Stopped):
        full_build(spark, landing_dir, hospital.root)
    assert (
        collect_multiset(
            build.build_reconciliation_report(
                full_build(spark, landing_dir, hospital.root)
            )
        )
        == initial_report
    )


def test_interrupted_rebuild_keeps_fact_and_dimension_keys_consistent(
    spark, hospital, tmp_path, monkeypatch
):
    def get_revenue_by_name():
        views.publish_kpis(Warehouse.open(spark, hospital.root))
        return dict(
            collect_sorted_rows(
                spark.table(kpis.PATIENT_UTILIZATION), "full_name", "lifetime_revenue"
            )
        )

    ingest_pending(
        hospital,
        write_landing_file(
            tmp_path / "in", "patients_clean", "b.csv", patient("1", "Di")
        ),
    )
    for table in star.STAR_TABLES:
        interrupt_next_write(monkeypatch, table)
        with pytest.raises(Stopped):
            build.build_from_staging(hospital)
        assert get_revenue_by_name() == {"Ann Vale": 240, "Bo Reed": None}
    build.build_from_staging(hospital)
    assert get_revenue_by_name() == {"Ann Vale": 240, "Bo Reed": None, "Di": None}


def test_build_is_noop_when_no_file_matches_a_feed(spark, hospital, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "in", "", "invoices.csv", bill("B9", "2", 5)
    )
    assert read_bills(full_build(spark, landing_dir, hospital.root)) == INITIAL_BILLS


def test_published_views_reflect_merged_changes(spark, hospital):
    views.publish_kpis(hospital)
    change_rows = [make_bill_change(1, "INSERT", "B1", 900, payment_mode="INSURANCE")]
    reopened = Warehouse.open(spark, hospital.root)
    merge_changes(
        reopened,
        BILLING_FACT,
        make_dataframe(spark, change_rows, BILLING_FACT.change_schema()),
    )
    assert collect_sorted_rows(spark.table(kpis.INSURANCE_MIX), "total_revenue") == [
        (50,),
        (900,),
    ]


def test_check_keys_rejects_surrogate_key_gap(hospital):
    hospital["dim_patient"].replace(
        hospital.read("dim_patient").filter("patient_key = 2")
    )
    with pytest.raises(ValueError, match="dim_patient.patient_key"):
        build.check_keys(hospital)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            MergeMode.UPSERT,
            [(1, "B1", 2, None), *INITIAL_BILLS[1:], (5, "B0", None, 5)],
        ),
        (MergeMode.RESOLVE, [(1, "B1", 2, None), *INITIAL_BILLS[1:], (5, "B0", 1, 5)]),
        (MergeMode.MIRROR, [(1, "B1", 1, None), *INITIAL_BILLS[1:3], (5, "B0", 1, 5)]),
    ],
)
def test_merge_is_atomic_and_idempotent(spark, hospital, monkeypatch, mode, expected):
    change_rows = [
        make_bill_change(1, "DELETE", "B1", 10),
        make_bill_change(1, "INSERT", "B1", None, patient_id="10"),
        make_bill_change(1, "INSERT", "B0", 5, patient_id="10"),
        make_bill_change(1, "INSERT", "B4", 99),
        make_bill_change(2, "DELETE", "B4", 99),
    ]
    changes_df = make_dataframe(spark, change_rows, BILLING_FACT.change_schema())
    interrupt_next_write(monkeypatch, "fact_billing")
    with pytest.raises(Stopped):
        merge_changes(hospital, BILLING_FACT, changes_df, mode)
    assert read_bills(hospital) == INITIAL_BILLS
    for rewrite in (False, True):
        merge_changes(hospital, BILLING_FACT, changes_df, mode, rewrite)
        assert read_bills(hospital) == expected


@pytest.mark.parametrize("order", [1, -1], ids=["inserts first", "deletes first"])
def test_mirror_merge_is_independent_of_batch_order(spark, hospital, order):
    inserts = [
        make_bill_change(1, "INSERT", "B1", 11),
        make_bill_change(1, "INSERT", "B9", 90),
        make_bill_change(2, "INSERT", "B2", 22),
        make_bill_change(3, "INSERT", "B3", 33),
    ]
    deletes = [
        make_bill_change(2, "DELETE", bill_id, 1)
        for bill_id in ("B1", "B2", "B3", "B9")
    ]
    for batch in [inserts, deletes][::order]:
        changes_df = make_dataframe(spark, batch, BILLING_FACT.change_schema())
        fact_df = merge_changes(hospital, BILLING_FACT, changes_df, MergeMode.MIRROR)
    assert collect_sorted_rows(fact_df, "bill_id", "net_amount") == [
        ("B2", 22),
        ("B3", 33),
        ("B4", 0),
    ]


def test_billing_delivery_recovers_from_failure_at_each_write(
    hospital, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "billing_clean",
        "later.csv",
        bill("B3", "10", 33),
        bill("B0", "10", 5),
    )
    write_landing_file(landing_dir, "billing_dirty", "later.csv", bill("B1", "2", -1))
    ingest_pending(hospital, str(landing_dir))
    for table in ("billing_changes", "fact_billing", "billing_master"):
        interrupt_next_write(monkeypatch, table)
        with pytest.raises(Stopped):
            delivery.merge_staged_bills(hospital)
    ingest_pending(
        hospital,
        write_landing_file(
            landing_dir, "billing_clean", "last.csv", bill("B2", "2", 20)
        ),
    )
    delivery.merge_staged_bills(hospital)
    version = hospital["fact_billing"].version()
    delivery.merge_staged_bills(hospital)

    assert hospital["fact_billing"].version() == version
    assert read_bills(hospital)[2:] == [
        (3, "B3", 2, 33),
        (4, "B4", None, 0),
        (5, "B0", None, 5),
    ]
    assert collect_sorted_rows(
        hospital.read("billing_changes"), "commit_seq", "bill_id", "action"
    ) == [
        (1, "B0", "INSERT"),
        (1, "B3", "DELETE"),
        (1, "B3", "INSERT"),
    ]
    assert collect_sorted_rows(hospital.read("billing_error"), "bill_id") == [
        ("B1",),
        ("B4",),
    ]
    assert collect_multiset(hospital.read("billing_master")) == collect_multiset(
        hospital.staging.master(BILLING)
    )


def test_late_arriving_patient_gets_next_key_and_orphan_bills_are_repaired(
    hospital, tmp_path
):
    landing_dir = write_landing_file(
        tmp_path / "landing", "patients_dirty", "later.csv", patient("0", "Cy Late")
    )
    ingest_pending(hospital, landing_dir)
    delivery.merge_staged_patients(hospital)
    keys = collect_sorted_rows(
        hospital.read("dim_patient"), "patient_key", "patient_id"
    )
    assert keys == [(1, "10"), (2, "2"), (3, "0")]

    assert collect_sorted_rows(repair.repair_patient_keys(hospital)) == [
        (4, "B4", "0", 3, 0, True)
    ]
    assert collect_sorted_rows(repair.repair_patient_keys(hospital)) == []
    assert read_bills(hospital) == [*INITIAL_BILLS[:3], (4, "B4", 3, 0)]


@pytest.mark.parametrize("deliveries", [["ba"], ["b", "a"], ["a", "b"]], ids="+".join)
def test_merge_keeps_latest_landed_record_regardless_of_delivery_order(
    hospital, tmp_path, deliveries
):
    files = {
        "b": (1_000, [("2026-01-05", "Scheduled")]),
        "a": (2_000, [("2026-01-02", "Cancelled"), ("2026-01-20", "Completed")]),
    }
    for file_names in deliveries:
        for file_name in file_names:
            landed_at, records = files[file_name]
            lines = (
                make_appointment_line("A3", day, "2", "D1", "Dr Orn", status)
                for day, status in records
            )
            landing_dir = write_landing_file(
                tmp_path / "in", APPOINTMENTS.name, file_name, *lines
            )
            os.utime(
                f"{landing_dir}/{APPOINTMENTS.name}/{file_name}", (landed_at, landed_at)
            )
        ingest_pending(hospital, landing_dir)
        delivery.merge_staged_appointments(hospital)
    result_df = hospital.read("fact_appointment").filter("appt_id = 'A3'")
    assert collect_sorted_rows(result_df, "appt_date", "status") == [
        (date(2026, 1, 20), "COMPLETED")
    ]


def test_deliver_resolves_existing_and_new_orphans_idempotently(
    spark, hospital, tmp_path, monkeypatch
):
    landing_dir = write_landing_file(
        tmp_path / "in", "patients_dirty", "b.csv", patient("0", "Cy Late")
    )
    appointment_lines = make_appointment_line(
        "A3", "", "10", "D1", "dr orn", ""
    ), make_appointment_line("A4", "", "10", "D2", "Dr New", "")
    write_landing_file(landing_dir, APPOINTMENTS.name, "b.csv", *appointment_lines)
    write_landing_file(landing_dir, "billing_clean", "b.csv", bill("B5", "10", 7))
    views.publish_kpis(hospital)
    interrupt_next_write(monkeypatch, repair.KEY_REPAIR_TABLES[BILLING_FACT])
    with pytest.raises(Stopped):
        deliver(hospital, landing_dir)
    assert read_bills(hospital) == INITIAL_BILLS

    deliver(hospital, landing_dir)
    appointment_rows = collect_sorted_rows(hospital.read("fact_appointment"))
    assert [row[:4] for row in appointment_rows[4:]] == [
        (5, "A3", 3, 1),
        (6, "A4", 1, 5),
    ]
    assert read_bills(hospital)[3:] == [(4, "B4", 3, 0), (5, "B5", 1, 7)]
    assert collect_sorted_rows(hospital.read("billing_changes"), "bill_id") == [("B5",)]
    utilization = collect_sorted_rows(
        spark.table(kpis.PATIENT_UTILIZATION), "full_name", "lifetime_revenue"
    )
    assert utilization == [("Ann Vale", 240), ("Bo Reed", 7), ("Cy Late", 0)]

    versions = [hospital[table].version() for table in star.STAR_TABLES]
    deliver(hospital, landing_dir)
    assert collect_sorted_rows(repair.repair_appointment_keys(hospital)) == []
    assert [hospital[table].version() for table in star.STAR_TABLES] == versions


def test_refresh_ignores_incomplete_commit(spark, hospital, monkeypatch):
    def record_insert(bill_id):
        change_df = make_dataframe(
            spark,
            [make_bill_change(0, "INSERT", bill_id, 99)],
            BILLING_FACT.change_schema(),
        )
        record_changes(
            hospital, BILLING_FACT, change_df.drop("commit_seq", "committed_at")
        )

    interrupt_next_write(monkeypatch, "billing_changes")
    with pytest.raises(Stopped):
        record_insert("B1")
    record_insert("B4")
    change_stream = stream_change_log(hospital, BILLING_FACT)
    start_refresh(hospital, BILLING_FACT, change_stream, every=None).awaitTermination()
    assert read_bills(hospital) == [*INITIAL_BILLS[:3], (4, "B4", None, 99)]


def test_captured_exports_update_fact_table_via_change_log(spark, hospital):
    for status in ("Scheduled", "Cancelled"):
        export_rows = [
            tuple(
                make_appointment_line(
                    "A1", "2026-01-05", "2", "D1", "Dr Orn", status
                ).split(",")
            )
        ]
        capture_appointments(
            hospital, make_dataframe(spark, export_rows, APPOINTMENTS.schema)
        )
    change_stream = stream_change_log(hospital, APPOINTMENT_FACT)
    start_refresh(
        hospital, APPOINTMENT_FACT, change_stream, every=None
    ).awaitTermination()
    assert collect_multiset(hospital.read("fact_appointment"), "appt_id", "status") == {
        ("A1", "CANCELLED"): 2,
        ("A2", "NO-SHOW"): 2,
        ("A3", "UNKNOWN"): 1,
    }


def test_only_admin_extract_contains_unmasked_contact_details(
    spark, hospital, tmp_path
):
    extracts_dir = tmp_path / "extracts"
    extracts.publish_extracts(hospital, str(extracts_dir))
    extracts.publish_extracts(hospital, str(extracts_dir), [privacy.DOCTOR])

    for role in privacy.ROLES:
        files = (extracts_dir / role).rglob("*.parquet")
        content = " ".join(str(pq.read_table(file).to_pylist()) for file in files)
        assert "Ann Vale" in content
        assert (PHONE in content) == (EMAIL in content) == (role == privacy.ADMIN)
    datasets = {path.name: path for path in (extracts_dir / privacy.DOCTOR).iterdir()}
    assert sorted(datasets) == ["doctor_patient_view", "fact_appointment"]
    assert spark.read.parquet(str(datasets["doctor_patient_view"])).count() == 2


def test_republishing_extracts_purges_deleted_patient(spark, hospital, tmp_path):
    extracts.publish_extracts(hospital, str(tmp_path), [privacy.DOCTOR])
    hospital["dim_patient"].replace(
        hospital.read("dim_patient").filter("patient_id = '2'")
    )
    extracts.publish_extracts(hospital, str(tmp_path), [privacy.DOCTOR])

    role_dir = tmp_path / privacy.DOCTOR
    patients_df = spark.read.parquet(str(role_dir / "doctor_patient_view"))
    assert collect_sorted_rows(patients_df, "full_name") == [("Ann Vale",)]
    assert not any(
        "Bo Reed" in str(pq.read_table(file)) for file in role_dir.rglob("*.parquet")
    )


def test_build_from_staging_writes_no_contact_details_to_scratch_space(
    hospital, monkeypatch
):
    original_pin = ScratchSpace.pin
    pinned_columns = set()

    def spy_pin(scratch, df):
        pinned_columns.update(df.columns)
        return original_pin(scratch, df)

    monkeypatch.setattr(ScratchSpace, "pin", spy_pin)
    build.build_from_staging(hospital)
    assert "patient_id" in pinned_columns
    assert not pinned_columns & {"full_name", "phone", "email"}


def test_unknown_role_is_denied_extracts_and_gets_masked_contact_details(hospital):
    with pytest.raises(ValueError, match="unknown role"):
        extracts.get_datasets_for_role("admin_role", {})
    masked_df = privacy.apply_masking(hospital.read("dim_patient"), "admin_role")
    assert set(collect_multiset(masked_df, "phone", "email")) == {
        ("XXXXXX1234", "***@***.com")
    }
