"""Test the billing review queries against hand-computed results."""

from tests.helpers import collect_sorted_rows, write_inputs
from wardmart.queries import billing


def write_billing_inputs(folder, *bills):
    columns = ("bill_id", "net_amount", "payment_mode", "insurer_name")
    return write_inputs(
        folder, stg_billing_clean=[dict(zip(columns, bill)) for bill in bills]
    )


def test_null_payment_mode_is_flagged_as_unusual(spark, tmp_path):
    tables_dir = write_billing_inputs(
        tmp_path, ("1", "5", " cash "), ("2", "5", None), ("3", "5", "Voucher")
    )
    assert collect_sorted_rows(
        billing.unusually_paid_bills(spark, tables_dir), "bill_id"
    ) == [("2",), ("3",)]


def test_claim_with_blank_insurer_is_flagged_for_review(spark, tmp_path):
    claims = [
        (str(n), "5", "Insurance", insurer)
        for n, insurer in enumerate(["Acme", None, "", "  "])
    ]
    tables_dir = write_billing_inputs(
        tmp_path, *claims, ("4", "5", "Cash", ""), ("5", "-5", "Cash")
    )
    assert collect_sorted_rows(
        billing.bills_to_review(spark, tables_dir), "bill_id"
    ) == list(zip("1235"))
