from __future__ import annotations

import re

import pytest

from searchtrail.llm import queries
from searchtrail.llm.licenses import (
    BASE_NOTICES,
    evaluate_license_expression,
    scan_licenses,
)
from tests.llm.corpus import make_documents_df, read_table_rows
from tests.support import sort_rows, collect_sorted_rows


def reference_notices(doc_id, text):
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (pos, label)
        for phrase, label in BASE_NOTICES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", "mit", 0.9),
        ("GPL-2.0+ */", "gpl", 0.4),
        ("CC-BY-NC-SA-4.0.", "cc-by-nc", 0.1),
        ("MIT OR GPL-3.0-only AND AGPL-3.0", "agpl gpl mit", 0.9),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0", "agpl gpl mit", 0.3),
        ("GPL-2.0 WITH Classpath-exception-2.0", "gpl", 0.6),
        ("AGPL-3.0 AND GPL-2.0 WITH Classpath-exception-2.0", "agpl gpl", 0.3),
        ("GPL-2.0 WITH Home-made-exception", "gpl", 0.4),
        ("LicenseRef-Ours OR 0BSD) and more", "0bsd unknown", 1.0),
        ("MIT\nOR CC0-1.0", "mit", 0.9),
        ("(MIT OR", "unknown", 0),
        ("(MIT", "unknown", 0),
        ("", "unknown", 0),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, "mit", 0.9, id="deep"),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, freedom):
    terms, _ = evaluate_license_expression(expression.lower().encode())
    assert terms == (set(labels.split()), freedom)


def test_combines_spdx_tags_and_notices(spark):
    rows = [
        (1, "/* SPDX-License-Identifier: MIT OR CC-BY-NC-4.0 */"),
        (
            2,
            "# SPDX-License-Identifier: MIT\nParts are under the GNU General Public License.",
        ),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "All rights reserved."),
        (5, None),
    ]
    scans = {
        row.doc_id: row
        for row in scan_licenses(make_documents_df(spark, rows)).collect()
    }
    assert [scans[doc_id].score for doc_id in range(1, 6)] == [0.9, 0.4, 0.1, 0, 0]
    assert scans[1].findings[0] == (
        "tag",
        0,
        "mit or cc-by-nc-4.0",
        ["cc-by-nc", "mit"],
        0.9,
    )
    assert scans[2].findings[1] == (
        "notice",
        8,
        "gnu general public license",
        ["gpl"],
        0.4,
    )
    assert (scans[5].n_words, scans[5].findings) == (0, [])


def test_query_matches_brute_force_on_typical_and_edge_case_rows(
    spark, small_data, tmp_path
):
    edge_cases = [
        None,
        "",
        "cc by cc by CC_BY",
        "submit license",
        "MIT\n\tLicense",
        "mit licenses",
    ]
    edge_cases += [
        "émit license",
        "mit\xa0license",
        "apache\x00license",
        "word " * 500_000 + "cc-by",
    ]
    rows = read_table_rows(small_data, "documents", "doc_id", "text") + list(
        enumerate(edge_cases, 1000)
    )
    rows += [(None, "cc by"), (7, "cc by"), (7, "cc by")]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        reference_notices(*row) for row in rows
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
