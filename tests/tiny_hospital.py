"""A synthetic hospital dataset small enough to calculate expected results by hand.

Ann (id 2) has three bills and two appointments with a doctor whose name has two spellings. Bo
(id 10) has neither. One appointment and one quarantined bill belong to the unknown patient 0.
"""

from tests.helpers import write_landing_file

PHONE = "6000001234"
EMAIL = "front.desk@ward.test"


def patient(patient_id, name, dob="1990-01-31"):
    return f"{patient_id},{name},{dob},F,{PHONE},{EMAIL},tarskmere,varnesh,2020-01-01"


def make_appointment_line(
    appt_id, appt_date, patient_id, doctor_id, doctor_name, status
):
    return f"{appt_id},{appt_date},{patient_id},{doctor_id},{doctor_name},Eyes,09:00,{status}"


def bill(bill_id, patient_id, amount, payment_mode="Cash"):
    return f"{bill_id},2026-01-07,{patient_id},s1,Test,lab,{amount},0,0,{amount},{payment_mode},"


def land_tiny_hospital(landing_dir):
    """Write one CSV file per feed to the landing folder and return the folder's path."""
    lines_by_feed = {
        "patients_clean": [patient("2", "Ann Vale")],
        "patients_dirty": [
            patient("2", "A Vale", dob="30/02/1990"),
            patient("10", "Bo Reed"),
        ],
        "appointments_clean": [
            make_appointment_line("A1", "2026-01-05", "2", "D1", "Dr Orn", "Completed"),
            make_appointment_line("A2", "2026-01-06", "2", "D1", "DR ORN", "No-Show"),
            make_appointment_line("A3", "soon", "0", "", "", "Moved"),
        ],
        "billing_clean": [bill("B1", "2", "10.40", "Insurance"), bill("B2", "2", 20)],
        "billing_dirty": [
            bill("B2", "2", 21),
            bill("B3", "2", 30),
            bill("B4", "0", -40),
        ],
    }
    for feed, lines in lines_by_feed.items():
        write_landing_file(landing_dir, feed, "first.csv", *lines)
    return str(landing_dir)
