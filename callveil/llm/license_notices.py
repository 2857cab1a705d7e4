"""Templates for common license notices, keyed by SPDX identifier."""

import json
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Short declarations, and the sentences of each license's notice that distinguish it from similar licenses.
# Phrases in square brackets must match exactly, since a similar license could match on the remaining words alone.
NOTICES = {
    "AGPL-3.0": (
        "GNU [Affero General Public License, version 3]",
        "GNU [Affero General Public License as published] by the Free Software Foundation",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("[GNU General Public License, version 2]",),
    "GPL-3.0": ("[GNU General Public License, version 3]",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "LGPL-2.0": ("[Library General Public License, version 2]",),
    "LGPL-2.1": ("[Lesser General Public License, version 2.1]",),
    "LGPL-3.0": ("[Lesser General Public License, version 3]",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MIT-0": ("MIT No Attribution",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

_PUBLISHED = "General Public License as published by the Free Software Foundation"

# Standard headers of licenses that differ from a similar license only by a word, a version or a missing clause.
HEADERS = {
    "AGPL-3.0": ("under the [terms of the GNU Affero General Public License]",),
    "BSD-2-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials [provided with the distribution. THIS"
        " SOFTWARE IS PROVIDED]",
    ),
    "GPL-2.0": (
        f"[GNU {_PUBLISHED}; either version 2] of the License",
        f"[GNU {_PUBLISHED}; version 2]",
        "[terms of the GNU General Public License] as published by the Free Software"
        " [Foundation; either version 2 of the License]",
    ),
    "GPL-3.0": (
        f"[GNU {_PUBLISHED}, either version 3] of the License",
        f"[GNU {_PUBLISHED}, version 3]",
    ),
    "LGPL-2.0": (
        f"GNU [Library {_PUBLISHED}; either version 2] of the License",
        f"GNU [Library {_PUBLISHED}; version 2]",
        f"GNU [Lesser {_PUBLISHED}; either version 2 of] the License",
    ),
    "LGPL-2.1": (
        f"GNU [Lesser {_PUBLISHED}; either version 2.1] of the License",
        f"GNU [Lesser {_PUBLISHED}; version 2.1]",
    ),
    "LGPL-3.0": (
        f"GNU [Lesser {_PUBLISHED}, either version 3] of the License",
        f"GNU [Lesser {_PUBLISHED}, version 3]",
    ),
}

# The terms and versions of the Creative Commons licenses.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

TAG_LABEL = "SPDX-License-Identifier"

# Passages in a license's text that reference another license without declaring it.
MENTIONS = (
    "refer to the ordinary GNU General Public License, version 2",
    "means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, the"
    " GNU Affero General Public License, Version 3.0",
)


def _creative_commons_notices(variant: str, version: str) -> list[str]:
    """Return templates for the license's abbreviation, URL and full name, including the older `NoDerivs` spelling."""
    name = (
        f"Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} {version}"
    )
    url = f"creativecommons.org/licenses/{variant}/{version}"
    notices = {
        f"CC {variant} {version}",
        url,
        name,
        name.replace("NoDerivatives", "NoDerivs"),
    }
    return [f"[{notice}]" for notice in sorted(notices)]


def builtin_rows() -> list[dict]:
    """Return one row per notice (`license`, `text`, `required` phrases), plus an SPDX `tag` template per license."""
    cc_notices = {
        "-".join(("CC", *spec)): _creative_commons_notices(*spec)
        for spec in product(_CC_VARIANTS, _CC_VERSIONS)
    }
    notice_rows = [
        {
            "license": name,
            "text": re.sub(r"[\[\]]", "", text),
            "required": re.findall(r"\[(.*?)\]", text),
        }
        for name, texts in (*NOTICES.items(), *HEADERS.items(), *cc_notices.items())
        for text in texts
    ]
    return notice_rows + [
        {"license": name, "text": TAG_LABEL, "tag": name}
        for name in (*NOTICES, *cc_notices)
    ]


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return `builtin_rows` as a DataFrame."""
    schema = (
        "array<struct<license string, text string, required array<string>, tag string>>"
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(builtin_rows())), schema))
    )
