"""Tests for license scanning. The license notices are synthetic test data and apply to nothing."""

import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tabulary.llm import jobs, jobs_sql
from tabulary.llm.license_signatures import SIGNATURES, Signature
from tabulary.llm.licenses import license_summary, scan_licenses
from tests.llm.corpus import make_documents_df, random_text
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_executed_plan,
    get_sample_folder,
    collect_sorted_tuples,
)


def test_signature_matches_always_contain_a_keyword():
    for signature in SIGNATURES:

        @given(st.from_regex(signature.pattern, fullmatch=True))
        @settings(
            max_examples=8,
            phases=[Phase.generate],
            deadline=None,
            suppress_health_check=HealthCheck,
        )
        def assert_contains_keyword(text):
            assert set(signature.keywords) & set(text.split(" ")), signature

        assert_contains_keyword()


def test_resolves_overlapping_notices(spark):
    gpl = "GNU General Public License as published by the Free Software Foundation; either version"
    labels_by_text = {
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        f"the {gpl} 2 of the License, or (at your option) any later version.": "gpl-2-or-later",
        "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "SPDX-License-Identifier: MIT License text follows": "mit",
        "This is NOT licensed under the GPL v3. Tous droits RÉSERVÉS.": "all-rights-reserved",
        "Not released under the MIT License": "mit",
        "Er kam mit dem Zug; submit licenses, Apache helicopters, acc by nc": "",
    }
    summary_df = license_summary(
        scan_licenses(make_documents_df(spark, labels_by_text))
    )
    assert collect_sorted_tuples(summary_df.select("doc_id", "labels")) == list(
        enumerate(labels_by_text.values())
    )


def test_overlap_suppression_matches_brute_force(spark):
    patterns = [
        "ab ba",
        "aa(?: aa)+",
        "ba(?: [ab]b){1,4}",
        "aa ab ba",
        "bb aa",
        "ab ba",
        "ab",
    ]
    signatures = [
        Signature(f"r{n}", [pattern[:2]], pattern, 1.0)
        for n, pattern in enumerate(patterns)
    ]
    texts = [
        " ".join(word[:2] for word in random_text(n, 3 * n, "ab").split())
        for n in range(60)
    ]
    scans = sorted(scan_licenses(make_documents_df(spark, texts), signatures).collect())
    for text, scan in zip(texts, scans, strict=True):
        detections = sorted(
            (match.start() // 3, match.end() // 3 + 1, rank)
            for rank, pattern in enumerate(patterns)
            for match in re.finditer(pattern, text)
        )
        spans = {d: set(range(*d[:2])) for d in detections}
        maximal = [
            d for d in detections if not any(spans[d] < spans[e] for e in detections)
        ]
        findings = [
            d
            for d in maximal
            if not any(spans[d] & spans[e] for e in maximal if e[2] < d[2])
        ]
        assert [row[:3] for row in scan.detections] == detections
        assert [row[:3] for row in scan.findings] == findings


def test_handles_edge_case_documents(spark):
    notice = "x CC_BY\tNC; under the MIT license."
    unicode_lookalikes = "under the m\u0130t license, écc by nc, cc\xa0by nc"
    texts = [
        None,
        "",
        unicode_lookalikes,
        notice * 20_000,
        (None, notice),
        (None, notice),
    ]
    match_fields = ("cc-by-nc,mit", "cc-by-nc,mit", 0.9)
    no_match_fields = (0, None, None, "", "", 0.0)
    assert collect_sorted_tuples(
        license_summary(scan_licenses(make_documents_df(spark, texts)))
    ) == [
        *[(None, 8, 2, 1, 4, *match_fields)] * 2,
        (0, 0, *no_match_fields),
        (1, 0, *no_match_fields),
        (2, 9, *no_match_fields),
        (3, 160_000, 40_000, 1, 159_996, *match_fields),
    ]
    assert license_summary(scan_licenses(make_documents_df(spark, []))).collect() == []


def test_base_phrases_match_sql_without_python_udfs(spark):
    folder = get_sample_folder("sf0.01")
    result_df = jobs.document_licenses(spark, folder)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    expected = query_duckdb(folder, jobs_sql.BASE_LICENSE_PHRASES)
    assert_same_rows(result_df.drop("labels", "score"), expected)
