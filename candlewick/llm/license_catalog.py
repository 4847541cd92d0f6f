"""License catalogs: tables of ``license`` (an SPDX id), ``usage`` and ``text`` to match against.

A row may provide the ``digest`` of its canonical text instead of the text itself.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# License usage categories, ordered from least to most restrictive.
USAGES = ("permissive", "copyleft", "unreviewed", "restricted")

_GNU = "GNU General Public License"
_COMMONS = "Creative Commons Attribution"

# SPDX ids and the aliases used for them in license notices, grouped by usage category.
_NAMES = {
    "permissive": {
        "0BSD": ["Zero-Clause BSD"],
        "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
        "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
        "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
        "BSL-1.0": ["Boost Software License, Version 1.0"],
        "CC-BY-4.0": [f"{_COMMONS} 4.0 International"],
        "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
        "ISC": [],
        "MIT": ["Expat"],
        "Unlicense": [],
        "Zlib": [],
    },
    "copyleft": {
        "AGPL-3.0": ["AGPLv3", "GNU Affero General Public License, version 3"],
        "CC-BY-SA-3.0": [f"{_COMMONS}-ShareAlike 3.0 Unported"],
        "CC-BY-SA-4.0": [f"{_COMMONS}-ShareAlike 4.0 International"],
        "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
        "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
        "GPL-1.0": [],
        "GPL-2.0": ["GPLv2", f"{_GNU}, version 2", f"{_GNU} v2.0"],
        "GPL-3.0": ["GPLv3", f"{_GNU}, version 3", f"{_GNU} v3.0"],
        "LGPL-2.0": [],
        "LGPL-2.1": ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
        "LGPL-3.0": ["LGPLv3", "GNU Lesser General Public License, version 3"],
        "MPL-1.1": [
            "Mozilla Public License 1.1",
            "Mozilla Public License, version 1.1",
        ],
        "MPL-2.0": [
            "Mozilla Public License 2.0",
            "Mozilla Public License, version 2.0",
        ],
    },
    "restricted": {
        "CC-BY-NC-4.0": [f"{_COMMONS}-NonCommercial 4.0 International"],
        "CC-BY-NC-ND-4.0": [
            f"{_COMMONS}-NonCommercial-NoDerivatives 4.0 International"
        ],
        "CC-BY-NC-SA-4.0": [f"{_COMMONS}-NonCommercial-ShareAlike 4.0 International"],
        "CC-BY-ND-4.0": [f"{_COMMONS}-NoDerivatives 4.0 International"],
    },
}

# Notices are built by applying one template from each list, in order, to a license name.
_NOTICE_PARTS = (
    ["{}", "{} License"],
    ["{}", "a {}", "the {}", "the terms of the {}"],
    [
        "available under {}",
        "distributed under {}",
        "licensed under {}",
        "released under {}",
    ],
    [
        "{}",
        *(
            f"This {subject} is {{}}"
            for subject in ("code", "file", "project", "software", "work")
        ),
    ],
)

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
_ALL_RIGHTS_RESERVED_TEXT = "All rights reserved."

# Grant clauses from the licenses' standard source file headers.
_APACHE_GRANT = """under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License."""
_GNU_GRANT = """This {} is free software: you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_MOZILLA_GRANT = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_HEADERS = {
    "AGPL-3.0": [_GNU_GRANT.format("program", "Affero General", "3")],
    "Apache-2.0": [
        f"Licensed {_APACHE_GRANT}",
        f"The ASF licenses this file to You {_APACHE_GRANT}",
    ],
    "GPL-2.0": [_GNU_GRANT.format("program", "General", "2")],
    "GPL-3.0": [_GNU_GRANT.format("program", "General", "3")],
    "LGPL-2.1": [_GNU_GRANT.format("library", "Lesser General", "2.1")],
    "LGPL-3.0": [
        _GNU_GRANT.format(subject, "Lesser General", "3")
        for subject in ("library", "program")
    ],
    "MPL-2.0": [_MOZILLA_GRANT],
}

# Precomputed ``license_digests`` output for the published texts of the long licenses. Entries with
# three digests cover the full text and the terms alone, with and without their closing line.
# Recompute these whenever the canonical form changes.
_LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "ad08a391c46c4057922b2b91f3861acb91729157eade99bfc0b7871bb9971652",
        "904931d886e43dc64e25e6d9aa2f9c31b1eb9cb7122d2bd4e29e5e8b3f441376",
        "7c4b6c1249e4654f097d360652e0948ac15696b5675a2f4767435a27a672d2cb",
    ],
    "CC0-1.0": ["9ceb56d5cb5eda7cb5f71cf4bf78d3466de981496b8ba0b7fe5d8852d5e96c0d"],
    "GFDL-1.2": ["ae09820b118a5fa41bf91a0cb5504db8f42e96ee2229b0f764e964b525dca63d"],
    "GFDL-1.3": ["7804fa04ee2f19064ee534ce0a3688d91c07f3cccc35da434a1cdeb738723e62"],
    "GPL-1.0": ["b67004cee9758e54229f0007613579c9ff59739e99a99ad745bee9028b78ecdd"],
    "GPL-2.0": [
        "b3ec891c366b6bc30578ba53983739f61ae6f4f06238287b22f3ae953140bc07",
        "e3d846e7e9da4fe2b55aa8dae512845907d629a9c8322e1d1ab4041337235bd4",
        "7b6cfb139a63bbd1f98ca88b2c93118808f21447b82dc104524135c580670915",
    ],
    "GPL-3.0": [
        "6a254905d236f3bbaf1366502bd052628b0cd131e4a044f7194c4cbd28d61815",
        "c50be90109f7b2a6d0a8e01481587449d5291a566401dd6df9a648d879e8cda7",
        "6dd16e486ba163aafba3821912b75eb70282d2ddd9df1a27f4aae582d67f5a87",
    ],
    "LGPL-2.0": ["b7bc019c1519eb23867c6aa687db39014b94e33b8f01cf0aabf3b977e895adeb"],
    "LGPL-2.1": [
        "ae0172a4e41032e5974a908d84e711a4320386c44daa6c5b37d3c56f6e0236b0",
        "1d4ef54acce92cc4bee2d36125fda591c91dc0a0de36d5122a89b479565fa703",
        "1a35278f5bcac81cb735a31cd7e0498f5fae4b180c7b850eee0b67be4e9ccb96",
    ],
    "LGPL-3.0": ["271881c4b1dec726383afcd8decc3c0edea3fabc7b3e67d74ac233903ea1eac0"],
    "MPL-1.1": ["afb886344c1788e95637a11dbe14efc048332b3935f6d4d9049f46089ef05f64"],
    "MPL-2.0": ["afd54c1bf349dbfe2f81c39750fd8574a7d1ed2085b79ced9ec156702e471bea"],
}

# Published texts of the short licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(""),
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(_ISC_CONDITION),
    "MIT": _MIT,
}


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of common licenses: full texts, file headers and one-sentence notices."""
    names = []
    texts = [[ALL_RIGHTS_RESERVED_ID, "restricted", _ALL_RIGHTS_RESERVED_TEXT]]
    digests = []
    for usage, licenses in _NAMES.items():
        for spdx_id, aliases in licenses.items():
            names += [[spdx_id, usage, name] for name in (spdx_id, *aliases)]
            texts += [[spdx_id, usage, text] for text in _license_variants(spdx_id)]
            digests += [
                [spdx_id, usage, digest]
                for digest in _LONG_TEXT_DIGESTS.get(spdx_id, [])
            ]
    notices = _as_catalog(spark, names)
    for templates in _NOTICE_PARTS:
        notice_text = F.replace("choice", F.lit("{}"), "text").alias("text")
        notices = notices.withColumn("choice", F.explode(F.lit(templates)))
        notices = notices.select("license", "usage", notice_text)
    digest_entries = _as_catalog(spark, digests).withColumnRenamed("text", "digest")
    text_entries = notices.union(_as_catalog(spark, texts))
    return text_entries.unionByName(digest_entries, allowMissingColumns=True)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from one text file per license, named ``<SPDX id>`` or ``<SPDX id>.txt``.

    Licenses missing from the built-in catalog get the usage ``unreviewed``.
    """
    usage_by_id = {
        spdx_id: usage for usage, licenses in _NAMES.items() for spdx_id in licenses
    }
    usage_map = F.create_map(
        *(F.lit(part) for entry in usage_by_id.items() for part in entry)
    )
    spdx_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        spdx_id.alias("license"),
        F.coalesce(F.try_element_at(usage_map, spdx_id), F.lit("unreviewed")).alias(
            "usage"
        ),
        F.col("value").alias("text"),
    )


def _as_catalog(spark: SparkSession, rows: list[list[str]]) -> DataFrame:
    exploded = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(rows)).alias("row")
    )
    return exploded.selectExpr("row[0] AS license", "row[1] AS usage", "row[2] AS text")


def _license_variants(spdx_id: str) -> list[str]:
    """Return a license's SPDX tags, file headers, and full text under each common heading."""
    is_gnu = spdx_id.startswith(("AGPL", "GFDL", "GPL", "LGPL"))
    suffixes = ("", "-only", "-or-later") if is_gnu else ("",)
    texts = [f"SPDX-License-Identifier: {spdx_id}{suffix}" for suffix in suffixes]
    texts += _HEADERS.get(spdx_id, [])
    if spdx_id in LICENSE_TEXTS:
        title = f"{spdx_id} License"
        titles = ("", title, f"The {title}", f"The {title} ({spdx_id})")
        texts += map(
            "\n".join,
            product(titles, ("", _ALL_RIGHTS_RESERVED_TEXT), [LICENSE_TEXTS[spdx_id]]),
        )
    return texts
