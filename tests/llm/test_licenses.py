"""Tests that license scanning detects notices at any offset and agrees with brute-force template matching."""

import random
import re

from riskloom.llm import queries
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from riskloom.llm.licenses import (
    MISS_PROBABILITY,
    WINDOW_SIMILARITY,
    band_count,
    scan_licenses,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    read_table_rows,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text, templates=TEMPLATES):
    doc_shingles = shingles(text)
    scores = [
        (
            template,
            len(shingles(template.text) & doc_shingles) / len(shingles(template.text)),
        )
        for template in templates
    ]
    matches = [
        (template, containment)
        for template, containment in scores
        if containment >= 0.8
    ]
    best_by_family = {
        template.family: containment
        for template, containment in sorted(matches, key=lambda match: match[1])
    }
    return sorted(
        {
            template.license
            for template, containment in matches
            if containment == best_by_family[template.family]
        }
    )


def test_detects_every_template_at_every_offset(spark):
    cases = [
        (template, f"{generate_text(offset, offset)} {template.text.upper()}")
        for template in TEMPLATES
        for offset in range(5)
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(text for _, text in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == [
        brute_force_license_matches(text) for _, text in cases
    ]
    assert [(row.license, row.containment) for row in actual] == [
        (template.license, 1.0) for template, _ in cases
    ]


def test_detects_edited_notices_that_meet_containment_threshold(spark, no_broadcasts):
    rng = random.Random(8)
    templates = [
        LicenseTemplate(f"L{size}", f"L{size}", "permissive", generate_text(size, size))
        for size in (7, 13, 18, 30, 60, 150)
    ]

    def replace_random_words(text):
        return " ".join(
            "other" if rng.random() < 0.07 else word for word in text.split()
        )

    texts = [
        f"{generate_text(n, n % 7)} {replace_random_words(template.text)} {generate_text(n)}"
        for template in templates
        for n in range(200, 240)
    ]
    expected = [brute_force_license_matches(text, templates) for text in texts]
    actual = (
        scan_licenses(documents(spark, enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    assert 0.3 < sum(map(bool, expected)) / len(texts) < 0.8
    assert [row.licenses for row in actual] == expected
    assert (1 - WINDOW_SIMILARITY**2) ** band_count(
        8, MISS_PROBABILITY
    ) <= MISS_PROBABILITY


def test_reports_most_restrictive_license_and_null_for_edge_cases(spark):
    dual_licensed_row = (
        1,
        f"Released under the MIT License. {LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
    )
    licenses_df = scan_licenses(
        documents(spark, [dual_licensed_row, dual_licensed_row, *EDGE_CASE_ROWS])
    )
    expected = [(1, "CC-BY-NC-4.0", "noncommercial", 1.0, ["CC-BY-NC-4.0", "MIT"])] * 2
    assert to_row_multiset(licenses_df) == to_row_multiset(
        expected + [(doc_id, None, None, None, []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_license_scan_query_matches_brute_force(spark, small_data):
    expected = {
        doc_id: ",".join(brute_force_license_matches(text))
        for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        dict(
            queries.license_scan(spark, small_data)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
