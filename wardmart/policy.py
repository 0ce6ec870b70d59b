"""Business rules that control how a warehouse's metrics are calculated."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Business rule settings. All jobs that write to a warehouse must use the same policy.

    Attributes:
        amount_scale: Decimal places to keep in amounts: 0 for whole units, 2 for cents.
        exclude_quarantined: Exclude quarantined rows from the masters. By default they are copied
            to the error tables, and their repaired versions are still included.
        one_row_per_doctor: Deduplicate the doctor dimension by id. By default each spelling variant
            has a row, and the doctor's appointments are duplicated for each variant.
        count_once: Count each bill and visit once in the revenue and utilization KPIs. By default
            a bill is attributed to every appointment of its patient.
    """

    amount_scale: int = 0
    exclude_quarantined: bool = False
    one_row_per_doctor: bool = False
    count_once: bool = False


DEFAULT_POLICY = Policy()
