"""Test license detection on notices embedded in synthetic text at every offset within a window."""

import re

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, random_text
from wardmart.llm.license_templates import TEMPLATES, LicenseTemplate
from wardmart.llm.licenses import LshConfig, scan_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(
    spark, chance
):
    cases = [(template, offset) for template in TEMPLATES for offset in range(0, 33, 3)]
    rows = [
        (
            doc_id,
            f"{random_text(chance, offset)} {template.text}\n{random_text(chance, doc_id % 3 * 9)}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "license", "containment"
    )
    assert actual == [
        (doc_id, template.license, 1.0) for doc_id, (template, _) in enumerate(cases)
    ]


def test_scan_matches_brute_force_on_modified_notices(spark, chance):
    templates = [
        LicenseTemplate(f"L{size}", f"L{size}", random_text(chance, size))
        for size in (8, 20, 45, 90)
    ]
    rows = []
    for i in range(300):
        notice_words = chance.choice(templates).text.upper().split()
        for _ in range(chance.randint(0, 5)):
            notice_words[chance.randrange(len(notice_words))] = "altered"
        rows.append(
            (i, f"{'pad ' * chance.randint(0, 25)}{',\n'.join(notice_words)} pad")
        )

    expected = []
    for doc_id, text in rows:
        for template in templates:
            template_shingles = shingles(template.text)
            if (
                containment := len(template_shingles & shingles(text))
                / len(template_shingles)
            ) >= 0.8:
                expected.append((doc_id, template.license, containment))
    result_df = scan_licenses(documents(spark, rows), templates)
    assert (
        collect_sorted_rows(result_df, "doc_id", "license", "containment") == expected
    )
    assert 100 < len(expected) < 250


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, chance):
    dual_license_text = (
        f"Under the GNU General Public License, version 2. {random_text(chance, 90)}"
    )
    dual_license_text += " Under the GNU General Public License, version 3."
    rows = [(1, None), (2, ""), (3, "rights reserved"), (None, "All rights reserved.")]
    rows += [
        (4, dual_license_text),
        (4, dual_license_text),
        (5, random_text(chance, 50_000) + " CC BY 4.0"),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (4, "GPL-2.0"),
        (4, "GPL-3.0"),
        (5, "CC-BY-4.0"),
        (None, "All-Rights-Reserved"),
    ]
    assert 49_988 <= result_df.where("doc_id = 5").first().near_word <= 50_000
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().sparkPlan().toString()
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "bands"), [("too short", 128), ("all rights reserved", 16)]
)
def test_rejects_config_that_cannot_guarantee_lsh_collision(spark, text, bands):
    templates = [LicenseTemplate("X", "X", text)]
    with pytest.raises(ValueError, match="too short for"):
        scan_licenses(documents(spark, []), templates, banding=LshConfig(bands=bands))
