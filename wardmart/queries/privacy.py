"""Role-based data masking, views and extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardmart.jobs import build, extracts, views
from wardmart.operators.bags import union_tables
from wardmart.plans import privacy
from wardmart.plans.staging import Staging
from wardmart.queries.starting_points import create_staged_warehouse
from wardmart.scratch import new_temp_path
from wardmart.sources.schemas import PATIENTS
from wardmart.warehouse import Warehouse


def apply_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient dimension and return its unmasked admin and masked analyst rows."""
    patients = build.write_dim_patient(create_staged_warehouse(spark, data_dir))
    return union_tables(
        privacy.apply_masking(patients, role).select(lit(role).alias("role_name"), "*")
        for role in (privacy.ADMIN, privacy.ANALYST)
    )


def doctor_patient_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the doctors' view of all patients, which omits contact details and dates."""
    views.publish_doctor_view(Staging.at(spark, data_dir).master(PATIENTS))
    return spark.table(privacy.DOCTOR_PATIENT_VIEW)


def role_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a folder of datasets per role and count the contact details each dataset exposes."""
    output_dir = new_temp_path(spark, "extracts")
    # The warehouse also contains unmasked contact details, so keep it in the admin-only folder.
    warehouse = Warehouse(
        spark, f"{output_dir}/{privacy.ADMIN}/warehouse", staged=data_dir
    )
    build.build_masters(warehouse)
    build.write_star(warehouse)
    return extracts.build_pii_exposure_report(
        extracts.publish_extracts(warehouse, output_dir)
    )
