"""Schema definitions for the feeds, master tables, fact tables and their change logs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the three CSV layouts, in file order.
PATIENT_COLUMNS = (
    "patient_id",
    "full_name",
    "dob",
    "gender",
    "phone",
    "email",
    "city",
    "state",
    "registration_date",
)
APPOINTMENT_COLUMNS = (
    "appt_id",
    "appt_date",
    "patient_id",
    "doctor_id",
    "doctor_name",
    "department",
    "slot",
    "status",
)
BILLING_COLUMNS = (
    "bill_id",
    "bill_date",
    "patient_id",
    "service_code",
    "service_desc",
    "department",
    "gross_amount",
    "discount_amount",
    "tax_amount",
    "net_amount",
    "payment_mode",
    "insurer_name",
)

DOCTOR_COLUMNS = ("doctor_id", "doctor_name", "department")
NET_AMOUNT_COMPONENTS = ("gross_amount", "discount_amount", "tax_amount")
AMOUNT_COLUMNS = (*NET_AMOUNT_COMPONENTS, "net_amount")


@dataclass(frozen=True)
class Feed:
    """A CSV feed. All columns are staged as strings, so malformed values cannot fail the load."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"stg_{self.name}"

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])


TRUSTED_PATIENTS = Feed("patients_clean", PATIENT_COLUMNS, required=("patient_id",))
DIRTY_PATIENTS = Feed("patients_dirty", PATIENT_COLUMNS, required=("patient_id",))
APPOINTMENTS = Feed(
    "appointments_clean", APPOINTMENT_COLUMNS, required=("appt_id", "patient_id")
)
TRUSTED_BILLING = Feed("billing_clean", BILLING_COLUMNS, required=("bill_id",))
DIRTY_BILLING = Feed("billing_dirty", BILLING_COLUMNS, required=("bill_id",))
FEEDS = (TRUSTED_PATIENTS, DIRTY_PATIENTS, APPOINTMENTS, TRUSTED_BILLING, DIRTY_BILLING)


@dataclass(frozen=True)
class Entity:
    """A business entity with a trusted feed, a dirty feed and a single master table."""

    name: str
    trusted: Feed
    dirty: Feed

    @property
    def feeds(self) -> tuple[Feed, Feed]:
        return self.trusted, self.dirty

    @property
    def id(self) -> str:
        return self.trusted.id

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.trusted.columns[1:]

    @property
    def master_table(self) -> str:
        return f"{self.name}_master"

    @property
    def error_table(self) -> str:
        return f"{self.name}_error"


PATIENTS = Entity("patients", TRUSTED_PATIENTS, DIRTY_PATIENTS)
BILLING = Entity("billing", TRUSTED_BILLING, DIRTY_BILLING)
ENTITIES = (PATIENTS, BILLING)


@dataclass(frozen=True)
class Fact:
    """A fact table and the change log used to update it.

    ``updatable`` lists the columns that a change overwrites. ``image`` lists the columns of the
    row image in each change log record.
    """

    table: str
    key: str
    foreign_keys: tuple[str, ...]
    date: str
    updatable: tuple[str, ...]
    change_log: str
    image: tuple[str, ...]

    @property
    def id(self) -> str:
        return self.image[0]

    def change_schema(self, amount_scale: int = 0) -> StructType:
        """Return the change log schema: commit metadata, action and the cleaned row image."""
        types: dict[str, DataType] = {
            "commit_seq": LongType(),
            "committed_at": TimestampNTZType(),
            self.date: DateType(),
            **dict.fromkeys(AMOUNT_COLUMNS, DecimalType(38, amount_scale)),
        }
        names = ("commit_seq", "committed_at", "action", *self.image)
        return StructType(
            [StructField(name, types.get(name, StringType())) for name in names]
        )


APPOINTMENT_FACT = Fact(
    table="fact_appointment",
    key="appt_key",
    foreign_keys=("patient_key", "doctor_key"),
    date="appt_date",
    updatable=("appt_date", "slot", "status"),
    change_log="appointment_changes",
    image=APPOINTMENT_COLUMNS,
)
BILLING_FACT = Fact(
    table="fact_billing",
    key="bill_key",
    foreign_keys=("patient_key",),
    date="bill_date",
    updatable=("bill_date", "net_amount", "payment_mode"),
    change_log="billing_changes",
    image=BILLING_COLUMNS,
)
FACTS = (APPOINTMENT_FACT, BILLING_FACT)

APPOINTMENTS_RELOAD = "stg_appointments_reload"
LANDING_LINES = "landing_lines"
FOLLOWUP_LINES = "appointment_followup_lines"

_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("feed", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("line_text", StringType()),
    ]
)
INPUT_SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    **{fact.change_log: fact.change_schema() for fact in FACTS},
    APPOINTMENTS_RELOAD: APPOINTMENTS.schema,
    LANDING_LINES: _LINES_SCHEMA,
    FOLLOWUP_LINES: _LINES_SCHEMA,
}
