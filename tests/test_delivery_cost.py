"""Test that a delivery avoids full table rewrites. The patients and bills are synthetic."""

from pathlib import Path

from tests.helpers import collect_multiset, write_landing_file, collect_sorted_rows
from tests.tiny_hospital import bill, patient
from wardmart.sources.schemas import ENTITIES
from wardmart.streaming.ingest import deliver


def test_delivery_does_not_rewrite_master_or_error_tables(hospital, tmp_path):
    landing = tmp_path / "landing"
    write_landing_file(
        landing,
        "patients_dirty",
        "second.csv",
        patient("0", "Cy Moor", dob="31/02/1990"),
    )
    write_landing_file(
        landing, "billing_dirty", "second.csv", bill("B3", "2", 5), bill("", "2", 1)
    )
    deliver(hospital, str(landing))

    assert collect_sorted_rows(hospital.read("billing_error"), "bill_id") == [
        ("B4",),
        (None,),
    ]
    for entity in ENTITIES:
        assert collect_multiset(hospital.read(entity.master_table)) == collect_multiset(
            hospital.staging.master(entity)
        )
        assert collect_multiset(hospital.read(entity.error_table)) == collect_multiset(
            hospital.staging.quarantined(entity)
        )
        for table_name in (entity.master_table, entity.error_table):
            assert len(list(Path(hospital.root, table_name).glob("*/*-full*"))) == 1
