"""Built-in license texts and notices, used when no custom catalog is provided."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Full texts of short licenses and standard header notices of long ones, keyed by SPDX identifier.
STANDARD_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_NOTICE.format(2),
    "GPL-3.0-or-later": _GPL_NOTICE.format(3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# Canonical full-text digests of long licenses. Where a license has two, the second excludes the appendix.
# Generated by running read_license_files and license_digests on Debian's /usr/share/common-licenses.
LONG_LICENSE_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a": "Artistic-1.0-Perl",
    "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf": "CC0-1.0",
    "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9": "GFDL-1.2-only",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3-only",
    "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926": "GPL-1.0-only",
    "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911": "GPL-1.0-only",
    "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367": "GPL-2.0-only",
    "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370": "GPL-2.0-only",
    "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e": "GPL-3.0-only",
    "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903": "GPL-3.0-only",
    "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4": "LGPL-2.0-only",
    "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674": "LGPL-2.0-only",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1-only",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1-only",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0-only",
    "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3": "MPL-1.1",
    "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d": "MPL-2.0",
}

# Standalone license notices.
LICENSE_NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "This work is in the public domain.": "LicenseRef-Public-Domain",
}

_GNU_FAMILIES = {
    "GPL": ("General Public License", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# One-sentence notices follow the template "<subject> <verb> under <article> <license name>".
_SUBJECTS = (
    "",
    *(
        f"This {noun} is"
        for noun in (
            "code",
            "content",
            "file",
            "program",
            "project",
            "software",
            "work",
        )
    ),
)
_VERBS = ("available", "distributed", "licensed", "published", "released")
_ARTICLES = ("", "a", "the", "the terms of the")


def license_names() -> dict[str, list[str]]:
    """Return the common aliases of each license, keyed by SPDX identifier."""
    aliases_by_id = {
        "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
        "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
        "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
        "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
        "ISC": [],
        "MIT": ["The MIT License (MIT)"],
        "MPL-2.0": [
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ],
        "Unlicense": [],
    }
    for family, (title, versions) in _GNU_FAMILIES.items():
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            prefixes = (
                f"GNU {title}, version ",
                f"GNU {title} v",
                f"GNU {family} v",
                f"{family}v",
                f"{family}-",
            )
            gnu_aliases = [
                prefix + variant for prefix in prefixes for variant in version_variants
            ]
            aliases_by_id[f"{family}-{version}-only"] = gnu_aliases
            aliases_by_id[f"{family}-{version}-or-later"] = [
                f"{name} or later" for name in gnu_aliases
            ]
    for code in _CC_LICENSES:
        title = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in code.split("-")
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            suffixes = ("", "License", f"{jurisdiction} License")
            aliases_by_id[f"CC-{code}-{version}"] = [
                f"{title} {version} {suffix}" for suffix in suffixes
            ]
    return {
        spdx_id: [spdx_id, f"{spdx_id} License", *aliases]
        for spdx_id, aliases in aliases_by_id.items()
    }


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in (``license``, ``text``) catalog: standard texts, SPDX tags and one-sentence notices."""
    aliases_by_id = license_names()
    texts = [(spdx_id, text) for text, spdx_id in LICENSE_NOTICES.items()]
    texts += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in aliases_by_id
    ]
    for spdx_id, text in STANDARD_TEXTS.items():
        texts += [
            (spdx_id, f"{title}\n{text}")
            for title in ("", *aliases_by_id[spdx_id][1:4])
        ]

    notices_df = _pairs_to_df(
        spark,
        [
            (spdx_id, name)
            for spdx_id, aliases in aliases_by_id.items()
            for name in aliases
        ],
    )
    for col_name, choices in (
        ("subject", _SUBJECTS),
        ("verb", _VERBS),
        ("article", _ARTICLES),
    ):
        notices_df = notices_df.withColumn(col_name, F.explode(F.lit(list(choices))))
    sentence = F.concat_ws(" ", "subject", "verb", F.lit("under"), "article", "text")
    return _pairs_to_df(spark, texts).union(notices_df.select("license", sentence))


def known_digests(spark: SparkSession) -> DataFrame:
    """Return precomputed (``digest``, ``license``) rows for licenses too long to embed as text."""
    pairs = [(spdx_id, digest) for digest, spdx_id in LONG_LICENSE_DIGESTS.items()]
    return _pairs_to_df(spark, pairs).select(F.col("text").alias("digest"), "license")


def _pairs_to_df(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    rows_json = json.dumps(
        [{"license": spdx_id, "text": text} for spdx_id, text in pairs]
    )
    parsed = F.from_json(F.lit(rows_json), "array<struct<license string, text string>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
