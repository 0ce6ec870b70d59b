"""Test which extracts are copied directly from stored files and which must be rewritten."""

from pathlib import Path

from pyspark.sql.functions import lit

from tests.helpers import collect_multiset
from wardmart.jobs import extracts, layout
from wardmart.plans import privacy
from wardmart.sources.schemas import APPOINTMENT_FACT


def read_parquet_bytes(folder):
    return sorted(file.read_bytes() for file in Path(folder).glob("*.parquet"))


def test_dataset_without_masked_columns_is_copied_without_reencoding(
    hospital, tmp_path, configure
):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    output_dir = tmp_path / "50% of a+b"
    extracts.publish_extracts(hospital, str(output_dir))

    (snapshot_dir,) = Path(hospital.root, "fact_appointment").glob("*/*-full*")
    for role in privacy.ROLES:
        assert (
            read_parquet_bytes(output_dir / role / "fact_appointment")
            == read_parquet_bytes(snapshot_dir)
            != []
        )


def test_extracts_apply_patches_and_exclude_layout_and_metadata_columns(
    spark, hospital, tmp_path
):
    bill_df = hospital.read("fact_billing").filter("bill_key = 1")
    hospital["fact_billing"].patch(bill_df.withColumn("payment_mode", lit("UPI")))
    layout.cluster_facts(hospital, [APPOINTMENT_FACT])
    extracts.publish_extracts(hospital, str(tmp_path), [privacy.ANALYST])

    for name in (
        "fact_billing",
        "fact_appointment",
        "clean_appointments",
        "dim_patient",
    ):
        published_df = spark.read.parquet(str(tmp_path / privacy.ANALYST / name))
        assert collect_multiset(published_df) == collect_multiset(
            privacy.apply_masking(hospital.read(name), privacy.ANALYST)
        )
