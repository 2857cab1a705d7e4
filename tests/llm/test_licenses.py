"""Tests for license matching against a brute-force comparison of every document with every template."""

import re

import pytest

from callveil.llm.license_notices import MENTIONS, builtin_rows, builtin_templates
from callveil.llm.licenses import BandingConfig, scan_licenses
from callveil.llm.queries import declared_licenses
from callveil.scale import joins
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

TEMPLATE_SCHEMA = "license string, text string"
BUILTIN_TEMPLATES = builtin_rows()


def normalize_text(text):
    return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "


def shingles(text):
    words = normalize_text(text).split()
    return set(zip(words, words[1:], words[2:]))


def reference_license_matches(entries, templates):
    best_scores = {}
    shingled_templates = [
        (template, shingles(template["text"]))
        for template in templates
        if shingles(template["text"])
    ]
    for doc_id, text in entries:
        doc_shingles, tags = shingles(text), re.findall(
            r"spdx-license-identifier: (\S+)", (text or "").lower()
        )
        tags = {re.sub("-only|-or-later", "", tag) for tag in tags}
        for template, template_shingles in shingled_templates:
            containment, key = len(template_shingles & doc_shingles) / len(
                template_shingles
            ), (doc_id, text, template["license"])
            if containment >= 0.8 and all(
                normalize_text(phrase) in normalize_text(text)
                for phrase in template.get("required", ())
            ):
                if "tag" not in template or template["tag"].lower() in tags:
                    best_scores[key] = max(best_scores.get(key, 0), containment)
    return sorted(
        (
            (doc_id, name, containment)
            for (doc_id, _, name), containment in best_scores.items()
        ),
        key=repr,
    )


def test_detects_every_notice_at_every_window_offset(spark):
    notices = [
        f"{template['text']}: {template.get('tag', '')}"
        for template in BUILTIN_TEMPLATES
    ]
    texts = [
        f"{random_text(n, n)} {text.upper()} {random_text(-n, n % 3)}"
        for text in notices
        for n in range(8)
    ]
    matches = rows(
        scan_licenses(documents(spark, texts), builtin_templates(spark)),
        "doc_id",
        "license",
        "containment",
    )
    assert matches == reference_license_matches(enumerate(texts), BUILTIN_TEMPLATES)
    assert {
        (n, BUILTIN_TEMPLATES[n // 8]["license"], 1.0) for n in range(len(texts))
    } <= set(matches)


def test_spdx_tags_variants_and_mentions_match_only_declared_licenses(spark):
    spdx_cases = {
        name: [name] for name in ("MPL-2.0", "ISC", "CC0-1.0", "Unlicense", "MIT-0")
    }
    spdx_cases |= {
        "AGPL-3.0-only": ["AGPL-3.0"],
        "GPL-2.0+ WITH Made-Up-note": ["GPL-2.0"],
        "MIT-Made-Up": [],
    }
    spdx_cases |= {
        "(Apache-2.0 OR MIT).": ["Apache-2.0", "MIT"],
        "ISC\nMIT is a school": ["ISC"],
    }
    cases = {
        f"// SPDX-License-Identifier: {expression}": names
        for expression, names in spdx_cases.items()
    } | {
        "CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": [
            "CC-BY-NC-ND-4.0"
        ],
        "under CC BY-SA 3.0, see https://creativecommons.org/licenses/by-sa/3.0/": [
            "CC-BY-SA-3.0"
        ],
        f"GNU Lesser General Public License, Version 2.1. They {MENTIONS[0]} instead.": [
            "LGPL-2.1"
        ],
        f"Mozilla Public License Version 2.0. Secondary License {MENTIONS[1]}.": [
            "MPL-2.0"
        ],
    }
    matches = scan_licenses(documents(spark, cases), builtin_templates(spark))
    expected = [
        (doc_id, name) for doc_id, names in enumerate(cases.values()) for name in names
    ]
    assert rows(matches, "doc_id", "license") == sorted(expected, key=repr)


def gnu_header(name, version):
    return f"""
        # This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        # Public License as published by the Free Software Foundation, either version {version} of the License, or (at
        # your option) any later version.
        # This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        # implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License
        # for more details."""


def bsd_header(third_clause=""):
    return f"""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
           following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
           following disclaimer in the documentation and/or other materials provided with the distribution.
        {third_clause}
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED"""


def test_distinguishes_standard_headers_of_similar_licenses(spark):
    non_endorsement_clause = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission."""
    cases = [
        (gnu_header("General", "3"), ["GPL-3.0"]),
        (gnu_header("General", "2"), ["GPL-2.0"]),
        (
            gnu_header("General", "2").replace("License as", "License (GPL) as"),
            ["GPL-2.0"],
        ),
        (gnu_header("Affero General", "3"), ["AGPL-3.0"]),
        (gnu_header("Lesser General", "3"), ["LGPL-3.0"]),
        (gnu_header("Lesser General", "2.1"), ["LGPL-2.1"]),
        (gnu_header("Library General", "2"), ["LGPL-2.0"]),
        (
            gnu_header("General", "3") + gnu_header("Lesser General", "2.1"),
            ["GPL-3.0", "LGPL-2.1"],
        ),
        (bsd_header(), ["BSD-2-Clause"]),
        (bsd_header(non_endorsement_clause), ["BSD-3-Clause"]),
    ]
    cases = [
        (f"{random_text(n, n)} {text}", names)
        for text, names in cases
        for n in range(8)
    ]
    matches = scan_licenses(
        documents(spark, [text for text, _ in cases]), builtin_templates(spark)
    )
    expected = [
        (doc_id, name) for doc_id, (_, names) in enumerate(cases) for name in names
    ]
    assert rows(matches, "doc_id", "license") == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_containment_threshold_and_edge_case_rows(
    spread_spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # A synthetic license with five shingles.
    license_text = "share this freely but never sell it"
    templates = [
        ("Made-Up", license_text),
        ("Made-Up", license_text),
        (None, "one two three"),
        ("Short", "x"),
        ("Null", None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Share, this: freely but never sell us",
        "share this freely but never",
    ]
    texts.append(f"{random_text(1, 60_000)} {license_text}")
    entries = [
        *enumerate(texts),
        (None, license_text),
        (None, license_text),
        (0, license_text),
    ]
    templates_df = with_conflicting_columns(
        spread_spark.createDataFrame(templates, TEMPLATE_SCHEMA)
    )
    matches = scan_licenses(
        with_conflicting_columns(documents(spread_spark, entries)), templates_df
    ).collect()
    expected = reference_license_matches(
        entries, [{"license": name, "text": text} for name, text in templates]
    )
    assert sorted((row[1:4] for row in matches), key=repr) == expected
    assert (
        0.8 in [row.containment for row in matches]
        and 59_992 < max(row.near_word for row in matches) <= 60_000
    )


def test_lsh_collision_rate_matches_configured_probability(spark):
    # Each document shares exactly one shingle with its synthetic template, the minimum overlap the guarantee covers.
    config = BandingConfig(min_containment=0.3, collision=0.7)
    templates = spark.createDataFrame(
        [(str(n), f"t{n} u{n} v{n} w{n} x{n}") for n in range(400)], TEMPLATE_SCHEMA
    )
    docs = documents(
        spark,
        [
            f"{random_text(n, 3)} t{n} u{n} v{n} {random_text(-n, 4)}"
            for n in range(400)
        ],
    )
    assert 0.64 < scan_licenses(docs, templates, config).count() / 400 < 0.82
    assert 1 - 0.9 ** BandingConfig().bands >= BandingConfig().collision


@pytest.mark.parametrize(
    ("texts", "templates"),
    [([], [("MIT", "under the MIT")]), (["All rights reserved"], [])],
)
def test_empty_tables(spark, texts, templates):
    assert scan_licenses(
        documents(spark, texts), spark.createDataFrame(templates, TEMPLATE_SCHEMA)
    ).isEmpty()


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    matches = declared_licenses(spark, sample_dir)
    expected = reference_license_matches(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_sample_rows(sample_dir, "documents")
        ],
        BUILTIN_TEMPLATES,
    )
    assert (
        rows(matches, "doc_id", "license", "containment") == expected
        and len({row[1] for row in expected}) == 5
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(matches))
