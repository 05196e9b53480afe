import random
import re

import pytest

from starloom.llm.license_notices import MIT_GRANT, build_standard_notices
from starloom.llm.licenses import CUE_PATTERN, LicenseScanner, scan_licenses
from starloom.llm.queries import license_scan, read
from tests.llm.support import documents, sort_rows, make_edge_case_rows, generate_text

LICENSE_BY_LINE = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(build_standard_notices(), CUE_PATTERN)
    return lambda text: scanner.scan(text.encode())


def strip_braces(wording):
    return wording.replace("{", "").replace("}", "")


@pytest.mark.parametrize(
    ("name", "wording"),
    build_standard_notices(),
    ids=[name for name, _ in build_standard_notices()],
)
def test_distinguishes_each_notice_from_similar_licenses(scan, name, wording):
    for seed in range(5):
        prefix = generate_text(seed, 90 * seed) + "\n"
        (finding,) = scan(
            prefix
            + strip_braces(wording).upper().replace("\n", "\n# ")
            + "\n"
            + generate_text(2, 300)
        )
        assert (finding.license, finding.start) == (name, len(prefix.encode()))
        assert (finding.similarity, finding.missing, finding.added) == (1, [], [])


def test_reports_missing_and_added_words(scan):
    (finding,) = scan(
        strip_braces(MIT_GRANT)
        .replace("sublicense, ", "")
        .replace("any person", "any kind person")
    )
    assert (finding.license, finding.missing, finding.added) == (
        "MIT",
        ["sublicense"],
        ["kind"],
    )
    assert 0.9 < finding.similarity < 1


@pytest.mark.parametrize(
    "text",
    [
        "Bring your driving licence.",
        "under the GNU General Public License, version 9",
        "under the GNU General Public License, version 2.1",
        "under CC BY-XY 4.0",
    ],
)
def test_rejects_near_misses(scan, text):
    assert scan(text) == []


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("Licensed under the Apache License 2.0", "Apache-2.0"),
        ("Photo: CC BY-SA 3.0", "CC-BY-SA-3.0"),
        ("GNU General Public License v3.", "GPL-3.0"),
    ],
)
def test_detects_common_short_forms(scan, text, name):
    assert [finding.license for finding in scan(text)] == [name]


@pytest.mark.parametrize(
    ("notice", "count"),
    [(MIT_GRANT, 2), (MIT_GRANT, 15), ("under the MIT License", 10)],
)
def test_reports_every_occurrence_of_a_repeated_notice(scan, notice, count):
    assert [
        finding.license for finding in scan("\n".join([strip_braces(notice)] * count))
    ] == ["MIT"] * count


def reference_findings(text):
    """Find every verbatim notice by regex search over the full text, keeping the longest where matches overlap."""
    candidates = []
    for name, wording in build_standard_notices():
        words = [
            re.escape(word)
            for word in re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", wording.lower())
        ]
        pattern = r"\b" + r"\W+".join(words) + r"\b(?!\.[0-9])"
        candidates += [
            (-len(words), name, *match.span())
            for match in re.finditer(pattern, text.lower())
        ]
    findings = []
    for _, name, start, end in sorted(candidates):
        if all(end <= other[0] or other[1] <= start for other in findings):
            findings.append((start, end, name))
    return sorted(findings)


@pytest.mark.parametrize("seed", range(10))
def test_compressed_scan_matches_full_text_search(scan, seed):
    rng, parts = random.Random(seed), []
    for _, wording in rng.choices(build_standard_notices(), k=25):
        filler = generate_text(rng.random(), rng.choice([0, 1, 5, 60])).replace(
            "é", "e"
        )
        parts += [strip_braces(wording), "|"] * rng.choice([1, 1, 3]) + [filler]
    text = " ".join(parts)
    assert [
        (finding.start, finding.end, finding.license) for finding in scan(text)
    ] == reference_findings(text)


def test_detects_multiple_notices_at_end_of_long_text(scan):
    findings = scan(
        generate_text(1, 30_000) + " license " * 500 + "\n".join(LICENSE_BY_LINE)
    )
    assert [finding.license for finding in findings] == list(LICENSE_BY_LINE.values())


def test_handles_edge_case_documents(spark):
    rows = make_edge_case_rows()
    scanned_df = scan_licenses(
        documents(spark, [*rows, (99, "é. Released under the MIT Licence")])
    )
    expected = [(i, []) for i, _ in rows] + [(99, ["MIT"])]
    assert sort_rows(scanned_df.select("doc_id", "licenses").collect()) == sort_rows(
        expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_all_license_lines_in_corpus(spark, medium_dir):
    licenses_by_doc = {
        row.doc_id: set(row.licenses)
        for row in license_scan(spark, medium_dir).collect()
    }
    for row in read(spark, medium_dir).collect():
        assert licenses_by_doc[row.doc_id] == {
            name for line, name in LICENSE_BY_LINE.items() if line in row.text
        }
