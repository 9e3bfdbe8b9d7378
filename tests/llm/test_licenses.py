"""Tests for license detection by canonicalized text. The copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from windrow.llm.known_licenses import LONG_LICENSE_DIGESTS, STANDARD_TEXTS
from windrow.llm.licenses import license_digests, read_license_files, scan_licenses

MIT = STANDARD_TEXTS["MIT"]
BSD = STANDARD_TEXTS["BSD-3-Clause"]
MIT_SPELLING_VARIANT = (
    MIT.replace("sublicense", "sub-licence").replace('"', "”").replace(" and ", " & ")
)
BSD_BULLET_VARIANT = (
    BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER", "OWNER")
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
# Case name -> (text, expected whole-text license, all expected licenses).
CASES = {
    "title and copyright": (
        f"MIT License\n\nCopyright (c) 2021 Ann Example\n\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    "case and layout": (
        textwrap.fill(MIT.upper(), 50, initial_indent="# ", subsequent_indent="# "),
        "MIT",
        ["MIT"],
    ),
    "spelling and quotes": (MIT_SPELLING_VARIANT, "MIT", ["MIT"]),
    "bullets and owners": (
        f"© Example Ltd\r\nAll rights reserved.\r\n{BSD_BULLET_VARIANT}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    "one word changed": (MIT.replace("hereby granted", "hereby not granted"), None, []),
    "a clause added": (f"{MIT} It shall be used for good.", None, []),
    "a paragraph": (
        f"{prose(1)}\n\n{STANDARD_TEXTS['MPL-2.0']}\n\n{prose(2)}",
        None,
        ["MPL-2.0"],
    ),
    "lines": (
        f"All rights reserved.\n{LONG_TEXT}\nLicenced under CC BY-NC 4.0",
        None,
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
    ),
    "versions": (
        "Released under GPLv2.\nReleased under GPLv3+",
        None,
        ["GPL-2.0-only", "GPL-3.0-or-later"],
    ),
    "a tag": (
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}",
        None,
        ["Apache-2.0"],
    ),
    "a mention": ("It was not released under the MIT License.", None, []),
}


@pytest.fixture(scope="module")
def scanned(spark) -> list[tuple]:
    docs = with_conflicting_columns(
        documents(spark, [text for text, _, _ in CASES.values()] + EDGE_CASE_TEXTS),
        "digest",
        "license",
    )
    return sorted_rows(
        scan_licenses(docs.union(docs.limit(1))),
        "doc_id",
        "whole_text_license",
        "licenses",
    )


@pytest.mark.parametrize("case", CASES)
def test_matches_license_variants_but_not_modified_terms(scanned, case):
    assert scanned[list(CASES).index(case)][1:] == CASES[case][1:]


def test_edge_case_rows_each_return_one_row_with_no_matches(scanned):
    assert [row[1:] for row in scanned[len(CASES) :]] == [(None, [])] * len(
        EDGE_CASE_TEXTS
    )


def test_supports_custom_catalogue(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as\nyou like"),
        ("Blank", "..."),
        ("None", None),
        (None, "x"),
    ]
    catalogue_df = make_df(spark, "license string, text string", entries)
    result_df = scan_licenses(
        documents(spark, ["DO AS YOU LIKE!", "", "x"]), catalogue_df
    ).drop("canonical_sha256")
    assert sorted_rows(result_df) == [
        (0, "A", ["A", "B"]),
        (1, None, []),
        (2, None, []),
    ]


def test_file_catalogue_matches_license_without_appendix(spark, tmp_path):
    terms = "Do as you like.\nEND OF TERMS AND CONDITIONS"
    (tmp_path / "Own 1.0+.txt").write_text(f"{terms}\nHow to apply them.")
    docs = documents(spark, [f"{terms} How to apply them", terms, "How to apply them."])
    result_df = scan_licenses(docs, read_license_files(spark, str(tmp_path)))
    assert sorted_rows(result_df, "doc_id", "whole_text_license") == [
        (0, "Own 1.0+"),
        (1, "Own 1.0+"),
        (2, None),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no folder of licence texts"
)
def test_long_licenses_are_matched_by_digest(spark):
    apache, gpl = (
        (SYSTEM_LICENSES / name).read_text() for name in ("Apache-2.0", "GPL-3")
    )
    expected = {
        apache.replace("[yyyy] [name of copyright owner]", "2024 Example Ltd").replace(
            "http", "https"
        ): "Apache-2.0",
        apache.partition("APPENDIX")[0].upper(): "Apache-2.0",
        gpl.replace("License", "Licence").replace("\n", "\r\n"): "GPL-3.0-only",
        gpl.replace("irrevocable", "revocable"): None,
    }
    result_df = scan_licenses(documents(spark, expected))
    assert sorted_rows(result_df, "doc_id", "whole_text_license") == list(
        enumerate(expected.values())
    )
    digests_df = license_digests(read_license_files(spark, str(SYSTEM_LICENSES)))
    assert LONG_LICENSE_DIGESTS.keys() <= {
        digest for (digest,) in sorted_rows(digests_df, "digest")
    }
