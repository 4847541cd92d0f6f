"""Test license and notice detection by canonical digest. All copyright holders are fictional."""

from pathlib import Path
from textwrap import fill, indent

import pyspark
import pytest

from candlewick.llm.license_catalog import LICENSE_TEXTS, read_catalog
from candlewick.llm.license_scan import scan_licenses
from tests.llm.corpus import documents
from tests.rows import values

NO_FINDINGS = ([], None, False)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def whole(spdx_id: str, usage: str = "permissive") -> tuple:
    return [spdx_id], usage, True


def inside(*spdx_ids: str, usage: str = "permissive") -> tuple:
    return list(spdx_ids), usage, False


def collect_findings(spark, rows: list, catalog=None) -> list[tuple]:
    scanned = scan_licenses(documents(spark, rows), catalog)
    return [row[1:] for row in values(scanned, *scanned.columns)]


def test_equivalent_texts_match_and_altered_ones_do_not(any_spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    respelled = mit.replace("sublicense", "sub-licence").replace("HOLDERS", "owners")
    commented = indent(fill(respelled.replace(" and ", " & "), 60), " * ")
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("\n", "\r\n")
    expected = {
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Ada Example\n\n{mit}": whole(
            "MIT"
        ),
        f"/*\n * © 1999 Example Ltd.\n{commented.upper()}\n */": whole("MIT"),
        f"Copyright 2001 Example. All rights reserved.\n{bulleted}": whole(
            "BSD-3-Clause"
        ),
        mit.replace("and/or sell", "but not sell"): NO_FINDINGS,
        f"{mit}\nIt shall be used for good.": NO_FINDINGS,
        "Intro.\nLICENCED under the Apache License,\nVersion 2.0. More": inside(
            "Apache-2.0"
        ),
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": inside(
            "CC-BY-NC-4.0", "MIT", usage="restricted"
        ),
        "x = 1\n# SPDX-License-Identifier: GPL-3.0\ny = 2": inside(
            "GPL-3.0", usage="copyleft"
        ),
        "Text.\nCopyright 2020 Example. All rights reserved.": inside(
            ALL_RIGHTS_RESERVED, usage="restricted"
        ),
        "This is not released under the MIT License.": NO_FINDINGS,
    }
    assert collect_findings(any_spark, list(expected)) == list(expected.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_identifies_long_licenses_by_digest(spark):
    files = {
        name: name
        for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
    }
    files |= {
        f"{name}.0": name for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    apache = (SYSTEM_LICENSES / "Apache-2.0").read_text()
    expected = {
        apache: whole("Apache-2.0"),
        apache.replace("[yyyy] [name of copyright owner]", "2020 Example"): whole(
            "Apache-2.0"
        ),
        apache.split("APPENDIX")[0].upper(): whole("Apache-2.0"),
        apache.split("END OF TERMS")[0]: whole("Apache-2.0"),
        apache.split("APPENDIX")[0].replace("irrevocable", "revocable"): NO_FINDINGS,
        (SYSTEM_LICENSES / "CC0-1.0").read_text(): whole("CC0-1.0"),
    }
    for spdx_id, name in files.items():
        expected[(SYSTEM_LICENSES / name).read_text()] = whole(spdx_id, "copyleft")
    assert collect_findings(spark, list(expected)) == list(expected.values())


def test_detects_licenses_in_source_file_headers(spark):
    header = """Copyright (C) 2020 Example. All rights reserved.

    This program is free software; you can redistribute it and/or modify it under the terms of the
    GNU General Public License as published by the Free Software Foundation; either version 2 of
    the License, or (at your option) any later version."""
    expected = {
        Path(pyspark.__file__).read_text(): inside("Apache-2.0"),
        f"{indent(header, '// ')}\nint x;": inside("GPL-2.0", usage="copyleft"),
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;": inside(
            "GPL-3.0", usage="copyleft"
        ),
        "© 2020 Example. All rights reserved.\nLicensed under the MIT License.": inside(
            "MIT"
        ),
    }
    assert collect_findings(spark, list(expected)) == list(expected.values())


def test_matches_license_with_named_copyright_holder(spark):
    customized = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("name of the copyright holder", "name\nof Example, Inc.")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ADA EXAMPLE")
        .replace("THE COPYRIGHT HOLDER OR", "THE EXAMPLE\nPROJECT OR ITS")
    )
    text = f"Copyright (c) 2020 Example, Inc.\nAll rights reserved.\n\n{customized}"
    assert collect_findings(spark, [text]) == [whole("BSD-3-Clause")]


def test_matches_custom_catalog_read_from_files(spark, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text("Do as you like,\nbut keep this licence.")
    (tmp_path / "MPL-2.0").write_text("A stand-in for a long text.")
    (tmp_path / "Blank.txt").write_text("...")
    texts = [
        "do as you like but keep this license",
        "A stand-in for a long text",
        "",
        "?",
    ]
    findings = collect_findings(spark, texts, read_catalog(spark, str(tmp_path)))
    assert findings[:2] == [
        whole("Example-1.0", "unreviewed"),
        whole("MPL-2.0", "copyleft"),
    ]
    assert findings[2:] == [NO_FINDINGS, NO_FINDINGS]


def test_edge_case_rows_and_empty_table(spark):
    long_text = "Some words here. " * 100_000 + "Released under the MIT License."
    rows = [
        (None, "All rights reserved"),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
    ]
    findings = collect_findings(spark, rows)
    assert findings == [
        whole(ALL_RIGHTS_RESERVED, "restricted"),
        NO_FINDINGS,
        NO_FINDINGS,
        inside("MIT"),
    ]
    assert collect_findings(spark, []) == []
