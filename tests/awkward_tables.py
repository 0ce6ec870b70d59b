"""Synthetic test rows that cover edge cases in the source feeds.

Values are sampled from small pools, so ids collide within and across feeds and every tie-breaker
is exercised. The data is skewed: one patient accounts for about a third of the added rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.helpers import write_parquet
from wardmart.sources.schemas import (
    AMOUNT_COLUMNS,
    APPOINTMENTS,
    FACTS,
    FEEDS,
    FOLLOWUP_LINES,
    INPUT_SCHEMAS,
    LANDING_LINES,
)

ROWS_PER_TABLE = 300

IDS = [
    None,
    "",
    " ",
    "2",
    "10",
    "02",
    " 2",
    "é",
    "\U0001f600",
    "～",
    *map(str, range(30, 90)),
]
DATES = [
    *(
        None,
        "",
        "2024",
        "soon",
        " 2024-03-09",
        "2024-03-09\n",
        "2024-03-09 10:00",
        "0000-01-01",
    ),
    *("2024-03-09", "2024-3-9", "2024-03-16", "2024-03-17", "2023-02-29", "1582-10-10"),
    *("03/04/2024", "3/4/2024", "12/25/2001", "25/12/2001", "30/02/2001", "01/01/0000"),
    *("9-Mar-2024", "09-MAR-2024", "9-March-2024", "9-Mär-2024", "２０２４-03-09"),
]
AMOUNTS = [
    *(None, "", "n/a", "1,200.00", "12\t", "１２", "1.2.3", "-", "NaN", "1e50", "1_0"),
    *(
        "10.5",
        "-0.4",
        "-0.5",
        "-0.004",
        " 7 ",
        "+12.00",
        "1.2E+03",
        ".5",
        "5.",
        "-250",
        "0",
    ),
]
PLACES = [
    None,
    "",
    "  ",
    "tarsk mere",
    " TARSK MERE ",
    "tarsk  mere",
    "ísmark-by-sea",
    "o'dale\t",
]
RAW_VALUES = {
    "appt_id": IDS,
    "bill_id": IDS,
    "patient_id": [*IDS, *["700"] * 35],
    "doctor_id": [None, "", "D7", "d7", "D7 ", *(f"X{i}" for i in range(60))],
    "full_name": [
        None,
        "",
        " Ann Vale ",
        "ann vale",
        "Anne Vael",
        "Änn Vale",
        'Vale, "A"',
        "Al",
    ],
    "doctor_name": [None, "dr. ørn", " DR. ØRN", "Dr. Orn"],
    "gender": [None, "", " f ", "M", "male", "Other", "F\t"],
    "phone": [
        None,
        "",
        "12",
        "6000000000",
        "5000000000",
        "6000000001\n",
        "９000000000",
    ],
    "email": [
        None,
        " ",
        " A[AT]b.test ",
        "a@b.test",
        "a(at)b.test",
        "[at][at]",
        "É@b.test",
    ],
    "slot": [None, "", "09:15", " 09:15 ", "9:15", "after lunch"],
    "status": [
        None,
        " completed ",
        "Completed",
        "NO SHOW",
        "no-show",
        "Cancelled",
        "Scheduled",
    ],
    "service_code": [None, " x1", "X1", "x2"],
    "service_desc": [None, " scan ", 'a "b", c', "back\\slash"],
    "payment_mode": [None, "", " insurance ", "INSURANCE", "Cash", "upi", "Cheque"],
    "insurer_name": [None, "", " ", "Acme Cover", " acme cover "],
    **dict.fromkeys(("city", "state", "department"), PLACES),
    **dict.fromkeys(("dob", "registration_date", "appt_date", "bill_date"), DATES),
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNTS),
}
CHANGE_VALUES = {
    **RAW_VALUES,
    **dict.fromkeys(
        ("appt_id", "bill_id", "patient_id"), [*IDS[1:20], "new 1", "new 2"]
    ),
    **dict.fromkeys(
        ("appt_date", "bill_date"), [None, date(2024, 3, 9), date(2031, 1, 1)]
    ),
    **dict.fromkeys(AMOUNT_COLUMNS, [None, Decimal(-5), Decimal(0), Decimal(120)]),
    "commit_seq": [1, 2, 3, 5, 8, 2**62],
    "committed_at": [
        datetime(2026, 1, 2) + timedelta(seconds=150 * step) for step in range(9)
    ],
    "action": ["INSERT", "DELETE"],
    "status": ["COMPLETED", "NO-SHOW"],
    "payment_mode": [None, "INSURANCE", "CASH"],
}
FILE_NAMES = ["a b+c%20.csv", "_hidden=*[1].csv", "sub/é.csv.gz", ""]
FILE_NAMES += ["billing_clean_2026-01-02.csv", "billing_dirty_a,b:é_2026-01-02.csv"]
CSV_CORRUPTIONS = ["", '"', ",", '"x"y,', '""']


def write_edge_case_tables(sample_dir, output_dir):
    """Write each sample table to ``output_dir`` with edge-case and duplicate rows shuffled in."""
    rng = random.Random(7)
    for name, schema in INPUT_SCHEMAS.items():
        rows = pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        if name == LANDING_LINES:
            rows += _generate_landing_lines(rng, FILE_NAMES, FEEDS)
        elif name == FOLLOWUP_LINES:
            rows += _generate_landing_lines(
                rng, ["desk 1.csv", "desk 2.csv", "desk 3"], [APPOINTMENTS]
            )
        else:
            value_pools = (
                CHANGE_VALUES
                if name in [fact.change_log for fact in FACTS]
                else RAW_VALUES
            )
            rows += [
                {column: rng.choice(value_pools[column]) for column in schema.names}
                for _ in range(ROWS_PER_TABLE)
            ]
            rows += rng.choices(rows, k=ROWS_PER_TABLE // 5)
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, schema)


def _generate_landing_lines(rng, file_names, feeds):
    """Yield landing file lines with mixed feeds, line number gaps and malformed records."""
    for file_name in file_names:
        landed_at = datetime(2026, 1, rng.randint(1, 3), microsecond=rng.randint(0, 1))
        for line_no in [1, *rng.sample(range(2, 200), k=60)]:
            feed = rng.choice(feeds)
            text = ",".join(_random_csv_field(rng, column) for column in feed.columns)
            if rng.random() < 0.3:
                text = rng.choice(CSV_CORRUPTIONS) + text[: rng.choice([0, 20, None])]
            feed_name = (
                feed.name if rng.random() < 0.9 else rng.choice(["lab/results", ""])
            )
            yield file_name, line_no, feed_name, landed_at, text


def _random_csv_field(rng, column):
    value = (rng.choice(RAW_VALUES[column]) or "").replace("\n", "")
    should_quote = "," in value or rng.random() < 0.2
    return '"{}"'.format(value.replace('"', '""')) if should_quote else value
