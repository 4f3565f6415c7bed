"""Tests for license detection. The copyright holders and modified licenses are fictional."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery.llm.known_licenses import LICENSE_HEADERS, LICENSE_TEXTS, RIGHTS_RESERVED
from smeltery.llm.licenses import (
    load_bundled_digests,
    compute_license_digests,
    read_license_folder,
    scan_licenses,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import assert_rows

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]

# Location of the published license texts on Debian-based systems, and each file's license ID.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_NAMES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3")},
    **{name: name for name in ("LGPL-2.1", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}


def assert_licenses(spark, cases: list[tuple[str, str | None]]) -> None:
    result = scan_licenses(
        documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result.select("doc_id", "license"),
        [(i, name) for i, (_, name) in enumerate(cases)],
    )


def test_ignores_layout_case_copyright_lines_and_spelling_variants(spark):
    rewrapped = [
        ("\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n")), name)
        for name, text in LICENSE_TEXTS.items()
        for width in range(20, 100)
    ]
    commented = textwrap.indent(
        f"Copyright (c) 2031 Ann Other\nAll rights reserved.\n{BSD}", " * "
    )
    assert_licenses(
        spark,
        [
            *rewrapped,
            (f"The MIT Licence (MIT)\r\n\r\n© Acme Ltd\r\n{MIT.upper()}", "MIT"),
            (f"Copyright Ann Other{MIT}".replace("sublicense", "sub-licence"), "MIT"),
            (MIT.replace('"', "“").replace(" and ", " & "), "MIT"),
            (
                commented.replace("HOLDER", "OWNER").replace("2. ", "(b) "),
                "BSD-3-Clause",
            ),
        ],
    )


def test_modified_wording_does_not_match(spark):
    modified = [
        f"{MIT}Not for resale.",
        MIT.replace("free of", "for a"),
        MIT[:-40],
        f"See:{BSD}",
    ]
    assert_licenses(spark, [(text, None) for text in modified])


def test_allows_inline_holder_names_but_rejects_modified_clauses(spark):
    flattened = " ".join(
        BSD.replace("1.", "").replace("2.", "").replace("3.", "").split()
    )
    with_holder = flattened.replace("the copyright holder nor", "Acme Ltd. nor")
    with_holder = with_holder.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ACME")
    with_holder = with_holder.replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ACME")
    endorsement = "Neither the name of Acme Ltd. nor the names of its contributors may"
    clause = (
        "ACME, TO WHICH EVERY USER OWES A YEARLY FEE AND A REPORT ON ALL COPIES MADE, "
        * 2
    )
    assert_licenses(
        spark,
        [
            (with_holder, "BSD-3-Clause"),
            (
                with_holder.replace(endorsement, "The name of Ann Other may not"),
                "BSD-3-Clause",
            ),
            (LICENSE_TEXTS["ISC"].replace("THE AUTHOR", "ANN OTHER"), "ISC"),
            (MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "ANN OTHER"), "MIT"),
            (with_holder.replace(endorsement, "The name of Ann Other may"), None),
            (with_holder.replace("SHALL ACME", f"SHALL {clause}"), None),
        ],
    )


def test_detects_license_header_inside_comment(spark):
    headers = [
        (f"Copyright 2031 Acme{text}", name) for name, text in LICENSE_HEADERS.items()
    ]
    assert_licenses(
        spark, [(textwrap.indent(text, "// "), name) for text, name in headers]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no published licence texts",
)
def test_long_license_digests_match_published_texts(spark):
    cases = []
    for filename, name in SYSTEM_LICENSE_NAMES.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms, end_marker, _ = text.rpartition("END OF TERMS AND CONDITIONS")
        filled_in = text.replace("[yyyy] [name of copyright owner]", "2031 Ann Other")
        variants = [
            text,
            textwrap.indent(filled_in.upper(), "# "),
            terms,
            terms + end_marker,
        ]
        cases += [(variant, name) for variant in variants if variant]
        cases.append((f"{text}\nNot for resale.", None))
    assert_licenses(spark, cases)


def test_notices_match_only_whole_lines(spark):
    lines = [
        "# SPDX-License-Identifier: MIT",
        "prose",
        "Licenced under CC BY-NC 4.0.",
    ] * 2
    rows = [
        (1, "\n".join(lines)),
        (2, "Not licensed under MIT."),
        (3, "x\nAll Rights Reserved"),
    ]
    assert_rows(
        scan_licenses(documents(spark, rows)).drop("digest"),
        [
            (1, None, ["CC-BY-NC-4.0", "MIT"]),
            (2, None, []),
            (3, None, [RIGHTS_RESERVED]),
        ],
    )


def test_loads_licenses_from_folder(spark, tmp_path):
    for name in ("House-2.txt", "House-1.txt"):
        (tmp_path / name).write_text("Use this programme\nwhilst you like.\n")
    known_licenses = read_license_folder(spark, str(tmp_path))
    result = scan_licenses(
        documents(spark, [(1, "use this\nprogram while you like")]), known_licenses
    )
    assert_rows(result.select("license"), [("House-1",)])
    assert "Python" not in get_executed_plan(result)


def test_custom_digests_can_extend_bundled_digests(spark):
    custom_licenses = documents(spark, [(1, "Do as you like.")]).withColumn(
        "license", F.lit("House")
    )
    known_licenses = load_bundled_digests(spark).union(
        compute_license_digests(custom_licenses)
    )
    result = scan_licenses(
        documents(spark, [(1, "DO AS YOU LIKE"), (2, MIT)]), known_licenses
    )
    assert_rows(result.select("doc_id", "license"), [(1, "House"), (2, "MIT")])


def test_bundled_licenses_have_distinct_digests(spark):
    digests = load_bundled_digests(spark).groupBy("digest")
    assert (
        digests.agg(F.count_distinct("license").alias("names"))
        .filter("names > 1")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "- " * 200_000), (3, "one")]
    result = scan_licenses(documents(spark, rows, "license digest lines"))
    assert_rows(
        result.selectExpr("doc_id", "digest IS NULL", "license", "notices"),
        [(doc_id, doc_id in (0, 1, 2, None), None, []) for doc_id, _ in rows[:-1]],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
