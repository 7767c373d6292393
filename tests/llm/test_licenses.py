"""Tests for license scanning. The copyright holders and the Plum license are fictional."""

import textwrap
from pathlib import Path

import pytest

from matchmart.llm import queries
from matchmart.llm.license_texts import (
    APACHE_HEADER,
    END_OF_TERMS,
    FULL_TEXTS,
    RESERVED_ID,
)
from matchmart.llm.licenses import known_digests, read_licenses, scan_licenses
from tests.llm.corpora import (
    documents,
    generate_words,
    read_table_rows,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df_from_tuples, write_files

MIT, BSD = ("\n\n".join(FULL_TEXTS[name]) for name in ("MIT", "BSD-3-Clause"))
REWORDED_BSD = (
    BSD.replace("1. ", " * ").replace("2. ", "(b) ").replace("HOLDER OR", "OWNER OR")
)

# Location of the published license texts on Debian-based systems, and each file's SPDX ID.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}

# Case name -> (input text, expected licenses, expected is_license_text).
CASES = {
    "as published": (
        f"MIT License\n\nCopyright (c) 2031 Jo Roe\n\n{MIT}\n",
        ["MIT"],
        True,
    ),
    "rewrapped in a comment": (
        textwrap.indent(textwrap.fill(MIT.upper(), 37), " * ").replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    "other spellings": (
        "© Roe Ltd\n"
        + MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        ["MIT"],
        True,
    ),
    "other list marks": (
        f"Copyright 2030-2031, Roe\nAll rights reserved.\n\n{REWORDED_BSD}",
        ["BSD-3-Clause"],
        True,
    ),
    "one word changed": (MIT.replace("free of charge", "for a charge"), [], False),
    "a clause added": (f"{MIT} Not for plums.", [], False),
    "a file header": (
        textwrap.indent(f"Copyright 2031 Roe\n{APACHE_HEADER}", "# ") + "\n#\nprint(1)",
        ["Apache-2.0"],
        False,
    ),
    "two notices": (
        "// SPDX-License-Identifier: ISC\ncode\nThis work is licenced under the GNU GPL, v3.",
        ["GPL-3.0-only", "ISC"],
        False,
    ),
    "an article before the name": (
        "Released under a GPLv3 license.",
        ["GPL-3.0-only"],
        True,
    ),
    "a mention": ("This is not released under the MIT License.", [], False),
    "no licence given": ("A poem.\nAll Rights Reserved", [RESERVED_ID], False),
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    docs_df = documents(spark, enumerate(case[0] for case in CASES.values()))
    return {
        list(CASES)[row.doc_id]: tuple(row)[1:]
        for row in scan_licenses(docs_df).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_matches_license_copies_but_not_modified_terms(scanned, case):
    assert scanned[case] == CASES[case][1:]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the published texts aren't installed"
)
def test_detects_long_licenses_verbatim_commented_or_without_appendix(spark):
    texts, expected = [], []
    for filename, license_id in LICENSE_FILES.items():
        published = (SYSTEM_LICENSES / filename).read_text()
        commented = textwrap.indent(
            published.upper().replace("LICENSE", "LICENCE"), "# "
        )
        terms_only = "".join(published.partition(END_OF_TERMS)[:2])
        texts += [published, commented, terms_only, published.replace(" not ", " ", 1)]
        expected += [(len(texts) - offset, license_id) for offset in (4, 3, 2)]
    license_texts_df = scan_licenses(documents(spark, enumerate(texts))).filter(
        "is_license_text"
    )
    assert to_multiset(
        license_texts_df.selectExpr("doc_id", "explode(licenses) AS license_id")
    ) == to_multiset(expected)


def test_known_license_digests_are_unique(spark):
    duplicates_df = known_digests(spark).groupBy("digest").count().filter("count > 1")
    assert duplicates_df.count() == 0


def test_query_detects_all_license_notices(spark, sample_folder):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RESERVED_ID,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: [
            license_id
            for notice, license_id in notices.items()
            if notice in doc.split("\n")
        ]
        for doc_id, doc in read_table_rows(sample_folder, "documents", "doc_id", "text")
    }
    actual = (
        queries.license_scan(spark, sample_folder)
        .select("doc_id", "licenses")
        .collect()
    )
    assert dict(actual) == expected


def test_reads_license_catalog_from_folder(spark, tmp_path):
    catalog_df = read_licenses(
        spark, write_files(tmp_path, {"Plum-1.0+.txt": "Share your plums."})
    )
    result_df = scan_licenses(
        documents(spark, [(1, "SHARE\nyour plums"), (2, MIT)]), catalog_df
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, ["Plum-1.0+"], True),
        (2, [], False),
    ]


def test_handles_edge_case_rows(spark):
    entries = [
        ("A", "one"),
        ("A", "One!"),
        ("B", "one"),
        (None, "two"),
        ("C", None),
        ("D", "..."),
    ]
    catalog_df = create_df_from_tuples(spark, "license_id string, text string", entries)
    long_text = text(generate_words(1, 300_000)) + "\none"
    rows = [(1, None), (2, ""), (None, "one"), (4, "two"), (4, "two"), (5, long_text)]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), catalog_df
    )
    assert to_multiset(
        result_df.selectExpr("doc_id", "array_join(licenses, '')", "is_license_text")
    ) == to_multiset(
        [
            (1, "", False),
            (2, "", False),
            (None, "AB", True),
            (4, "", False),
            (5, "AB", False),
        ]
    )
    assert scan_licenses(documents(spark, []), catalog_df.limit(0)).count() == 0
