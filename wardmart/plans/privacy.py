"""Role-based masking and column restrictions for patient data.

These functions only transform the published data. Access control on the output directories must be
configured in the storage system.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardmart.functions.contacts import mask_email, mask_phone

ADMIN, ANALYST, DOCTOR = ROLES = ("ADMIN_ROLE", "ANALYST_ROLE", "DOCTOR_ROLE")

MASKS = {"phone": mask_phone, "email": mask_email}

DOCTOR_PATIENT_VIEW = "doctor_patient_view"
DOCTOR_VISIBLE_COLUMNS = ("patient_id", "full_name", "gender", "city", "state")


def apply_masking(
    df: DataFrame, role: str, masks: Mapping[str, Callable[[Column], Column]] = MASKS
) -> DataFrame:
    """Mask sensitive columns for every non-admin ``role``, including unknown roles."""
    if role == ADMIN:
        return df
    sensitive_cols = [name for name in df.columns if name.lower() in masks]
    if not sensitive_cols:
        return df
    return df.withColumns(
        {name: masks[name.lower()](col(name)) for name in sensitive_cols}
    )


def doctor_patient_view(patients: DataFrame) -> DataFrame:
    """Return all patients, omitting contact details, dates and surrogate keys."""
    return patients.select(*DOCTOR_VISIBLE_COLUMNS)
