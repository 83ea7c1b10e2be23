"""Tests that license rules detect the expected labels and the keyword prefilter drops no matches.

The notices in these tests are synthetic and do not grant any license.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm.license_rules import RULES, parse_rules
from foldsmith.llm.licenses import LicenseScanner, scan_licenses, suppress_detections
from foldsmith.llm.sql import load_corpus_sql
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
)

SCANNER = LicenseScanner(RULES)
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "/* Licensed under the Apache\n * License, Version 2.0 */": ["apache-2"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3": ["agpl-3"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "Dual-licensed: GPLv2 or the 3-clause BSD license.": ["bsd-3-clause", "gpl-2"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Creative Commons Atribución-NoComercial": ["cc-by-nc"],
    "Mozilla Public License, v. 2.0. All rights reserved.": [
        "all-rights-reserved",
        "mpl-2",
    ],
    "Veröffentlicht unter der MIT-Lizenz, mit Dank.": ["mit"],
    "This code is not licensed under the MIT License.": [],
    "It is compatible with the GPLv3, but is not in the public domain.": [],
    "Submit license plates to the ACC by NCAA rules.": [],
}


def test_assigns_most_specific_labels_to_notices(spark):
    rows = collect_sorted_rows(scan_licenses(make_documents(spark, list(NOTICES))))
    assert {row["text"]: row["licenses"] for row in rows} == NOTICES
    assert all((row["confidence"] > 0) == bool(row["licenses"]) for row in rows)


@settings(deadline=None, max_examples=4, suppress_health_check=list(HealthCheck))
@given(data=st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 50))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule_no, rule in list(enumerate(RULES))[first : first + 50]:
        text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert rule_no in {
            detection.rule_no for detection in SCANNER.detect(f" {text} ")
        }, text


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    rules = parse_rules("""
        keywords a, b, c, d, e
        name inner   b c
        name outer   a b c
        name twin    a b c
        name across  c d
        hint weaker  d e
        hint beyond  e
        """)
    detections = suppress_detections(LicenseScanner(rules).detect(" a b c d e "), rules)
    assert len(detections) == len(rules)
    assert [
        detection.label for detection in detections if not detection.suppressed
    ] == ["outer", "across", "beyond"]


def test_scans_edge_case_rows_without_truncation(spark):
    trailing_notice = (7, f"{prose(100_000, 0)} cc-by-nc, CC BY NC")
    rows = collect_sorted_rows(
        scan_licenses(
            table(
                spark,
                [*EDGE_CASE_ROWS, trailing_notice, (8, "cc"), (9, "by nc")],
                "licenses",
            )
        )
    )
    assert [row["n_words"] for row in rows[:6]] == [40, 0, 0, 0, 60, 60]
    offsets_by_doc = {
        row["doc_id"]: [hit["first_word"] for hit in row["detections"]] for row in rows
    }
    assert {
        doc_id: offsets for doc_id, offsets in offsets_by_doc.items() if offsets
    } == {7: [100_000, 100_003]}
    assert (
        len(rows) == len(EDGE_CASE_ROWS) + 3
        and scan_licenses(table(spark, [])).collect() == []
    )


def test_job_matches_sql_and_adds_labels(spark, small_dir):
    actual = jobs.license_scan(spark, small_dir).toArrow()
    expected = run_sql(small_dir, load_corpus_sql("base_license_phrases"))
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
    assert {"gpl-3", "all-rights-reserved"} <= set(actual["labels"].to_pylist())
