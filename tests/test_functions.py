"""Test column functions against hand-computed values. Contacts and malformed text are synthetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.helpers import make_dataframe
from wardmart.functions import amounts, contacts, dates, text
from wardmart.functions.csv_lines import csv_error_reason, parse_csv_fields
from wardmart.plans.cleansing import GENDERS

MARCH_9 = date(2024, 3, 9)
INVALID_DATES = [
    None,
    "",
    "2024",
    "2023-02-29",
    "0000-01-01",
    "24-03-09",
    "２０２４-03-09",
]
PADDED_DATES = [
    " 2024-03-09",
    "2024-03-09\n",
    "2024-03-09 10:00",
    "2024-03-9T",
    "+2024-03-09",
]
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "-",
    ".",
    "e5",
    "1,200.00",
    "1.2.3",
    "NaN",
    "Infinity",
    "0x10",
    "1d",
]

RULE_CASES = {
    "usual dates": (
        dates.parse_date,
        dict.fromkeys(["2024-03-09", "2024-3-9", "03/09/2024", "3/9/2024"], MARCH_9)
        | dict.fromkeys(["9-Mar-2024", "09-MAR-2024", "09-mar-2024"], MARCH_9)
        | dict.fromkeys(
            [*INVALID_DATES, *PADDED_DATES, "25/12/2001", "9-March-2024", "31-Apr-2024"]
        ),
    ),
    "mixed dates": (
        dates.parse_mixed_date,
        {
            "03/04/2001": date(2001, 4, 3),
            "3/4/2001": date(2001, 3, 4),
            "12/25/2001": date(2001, 12, 25),
            "30/02/2001": None,
        },
    ),
    "impossible day-first dates": (
        dates.is_impossible_day_first,
        {
            "30/02/2001": True,
            "12/25/2001": True,
            "03/04/2001": False,
            "soon": False,
            None: None,
        },
    ),
    "whole amounts": (
        amounts.parse_amount,
        {
            "10.5": 11,
            "-10.5": -11,
            "-0.4": 0,
            " 7 ": 7,
            "+12.00": 12,
            "1.2E+03": 1200,
            ".5": 1,
        }
        | {"9" * 38: 10**38 - 1, "0e99": 0, "1e-99999999": 0}
        | dict.fromkeys(
            [*INVALID_AMOUNTS, "12\t", "\n12", "１２", "9" * 38 + ".5", "1e2147483647"]
        ),
    ),
    "cents": (
        partial(amounts.parse_amount, scale=2),
        {"-0.40": Decimal("-0.4"), "-0.004": 0, "1.005": Decimal("1.01"), "1e36": None},
    ),
    "title case": (
        text.tidy_title,
        {
            " port  ÉRAV-by-sea ": "Port  Érav-by-sea",
            "a\tb\xa0c\t": "A\tb\xa0c\t",
            " ": "",
        }
        | {"ßa ǆa ﬁa": "SSa Ǆa FIa", None: None},
    ),
    "gender": (
        partial(text.normalize_category, vocabulary=GENDERS),
        {
            " f ": "FEMALE",
            "Male": "MALE",
            "F\t": "UNKNOWN",
            "Other": "UNKNOWN",
            None: "UNKNOWN",
        },
    ),
    "phones": (
        contacts.validate_phone,
        {"6000000000": "6000000000"}
        | dict.fromkeys(
            ["5000000000", "6000000000 ", "6000000000\n", "600000000０", None]
        ),
    ),
    "emails": (
        contacts.repair_email,
        {
            " Pat[AT]Ward.test ": "pat@ward.test",
            "at[at][at]": "at@@",
            "a(at)b": "a(at)b",
        },
    ),
    "masked phones": (
        contacts.mask_phone,
        {"6000001234": "XXXXXX1234", "12 ": "XXXXXX12 ", "": "XXXXXX", None: None},
    ),
    "masked emails": (
        contacts.mask_email,
        dict.fromkeys(["a@b.test", None], "***@***.com"),
    ),
}


@pytest.mark.parametrize("name", RULE_CASES)
def test_column_rule(spark, name):
    rule, expected = RULE_CASES[name]
    raw_df = make_dataframe(spark, [(value,) for value in expected], "raw string")
    assert dict(raw_df.select("raw", rule(col("raw"))).collect()) == expected


def test_net_amount_treats_nulls_as_zero_and_returns_null_on_overflow(spark):
    max_decimal = Decimal(10**38 - 1)
    rows = [
        (100, 30, 5),
        (None, 30, 5),
        (None, None, None),
        (max_decimal, None, max_decimal),
    ]
    df = make_dataframe(
        spark, rows, "gross decimal(38,0), discount decimal(38,0), tax decimal(38,0)"
    )
    actual = df.select(amounts.net_amount(*map(col, df.columns))).collect()
    assert [net for (net,) in actual] == [75, -25, 0, None]


def test_percentage_is_rounded_from_exact_quotient(spark):
    def exact_percentage(numerator, denominator):
        if numerator is None or not denominator:
            return None
        basis_points = int(
            abs(Fraction(10_000 * numerator, denominator)) + Fraction(1, 2)
        )
        return basis_points / 100 * (1 if numerator * denominator >= 0 else -1)

    rng = random.Random(1)
    just_below_half = (14_375 * 10**20 - 1, 10**25)
    pairs = [
        (23, 160),
        (-23, 160),
        (23, -160),
        (1, 0),
        (None, 3),
        (3, None),
        just_below_half,
    ]
    pairs += [
        (10**37, 4 * 10**37),
        (0, -5),
        (1 - 10**38, 10**38 - 1),
        (1, 10**38 - 1),
        (10**10, 3),
    ]
    pairs += [
        (sign * 14_375 * 10**32 + delta, 10**37)
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    pairs += [
        (rng.randint(-999, 999), rng.choice([8, 160, 800, -7])) for _ in range(500)
    ]
    df = make_dataframe(spark, pairs, "part decimal(38,0), whole decimal(38,0)")
    actual = df.select(amounts.percentage(col("part"), col("whole"))).collect()
    assert [value for (value,) in actual] == [exact_percentage(*pair) for pair in pairs]


def parse_csv_line(line):
    """Parse a CSV line character by character. Return its fields, or None if quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_csv_parsing_matches_reference_parser(spark):
    rng = random.Random(2)
    alphabet = ['"', '"', ",", ",", "a", " ", "\\", "#", "\0", "é", "﻿", " "]
    lines = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(5_000)]
    lines.append('a,"' + 'x"",' * 100_000 + '",b')
    line_col = col("line")
    result_df = make_dataframe(spark, zip(lines), "line string").select(
        csv_error_reason(line_col, 3), parse_csv_fields(line_col)
    )

    for raw_line, (error_reason, fields) in zip(
        lines, result_df.collect(), strict=True
    ):
        expected = parse_csv_line(raw_line)
        if expected is None:
            assert error_reason == "BAD_QUOTING", raw_line
        elif len(expected) == 3:
            assert (error_reason, fields) == (None, expected), raw_line
        else:
            assert error_reason == (
                "TOO_FEW_FIELDS" if len(expected) < 3 else "TOO_MANY_FIELDS"
            ), raw_line
