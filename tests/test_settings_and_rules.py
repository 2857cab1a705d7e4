"""Test that invalid settings fail fast and that rule prefilters never drop a match."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callveil.operators.redaction import redact_text
from callveil.rules import DIGIT, Rule, load_rules, select_rules
from callveil.settings import Settings
from callveil.vocabulary import ENTITY_TYPES


@pytest.mark.parametrize(
    "wrong",
    [
        {"sample_percent": -1},
        {"sample_percent": 100.5},
        {"sample_percent": float("nan")},
        {"sample_percent": "50"},
        {"sample_percent": None},
        {"media_format": "WAV"},
        {"media_format": "aiff"},
        {"entity_types": ["NAME", "PASSPORT"]},
        {"entity_types": []},
        {"writer_name": ""},
        {"transcripts_bucket": "audio-bucket"},
        {"overwrite_original": "false"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_entity_types_accept_list_or_comma_separated_string():
    assert Settings(entity_types="SSN,NAME,SSN").entity_types == ("NAME", "SSN")
    assert Settings(entity_types=["ALL", "PIN"]).entity_types == ENTITY_TYPES


def test_selected_entity_type_requires_rule(rules):
    assert [rule.entity_type for rule in select_rules(rules, ["SSN", "PIN"])] == [
        "PIN",
        "SSN",
    ]
    with pytest.raises(ValueError, match="SSN"):
        select_rules(rules[:2], ["SSN"])


@pytest.mark.parametrize(
    "regex",
    [
        "a",
        "(a)",
        "((pin|code) )(a)",
        "(?:()(a))+",
        "()(a@)|b",
        "()(a(?!@))",
        "(?i)()(a)",
    ],
)
def test_rule_with_unsupported_regex_structure_is_rejected(regex):
    with pytest.raises(ValueError, match="the rule for PIN"):
        Rule("PIN", regex)


def test_large_rule_table_is_fully_applied_and_empty_table_is_rejected(spark):
    rules_df = spark.range(300).selectExpr(
        "string(id) AS entity_type", "printf('(code )(x%dx)', id) AS regex"
    )
    texts_df = spark.createDataFrame(
        [("code x0x, code x299x, code x300x",)], "text string"
    )
    assert redact_text(texts_df, load_rules(rules_df)).first() == (
        "code [PII], code [PII], code x300x",
        2,
        ["0", "299"],
    )
    with pytest.raises(ValueError, match="empty"):
        load_rules(rules_df.limit(0))


@pytest.mark.parametrize("tag", ["", "a b", 'a"', "a/b", "a\\b", "█"])
def test_json_unsafe_redaction_tag_is_rejected(tag):
    with pytest.raises(ValueError, match="redaction_tag"):
        Settings(redaction_tag=tag)


@pytest.mark.parametrize(
    ("regex", "clues"),
    [
        ("()([0-9]{3}-[0-9]+)", {DIGIT, "-"}),
        ("()([a@-]+/b)", {"/"}),
        ("()(a@?b-*c/{0,2})", set()),
        ("()((?:a@b)?c)", set()),
        ("()(a@b|c-@)", {"@"}),
        ("()(a@|b)", set()),
        ("()([a[b]@])", set()),
        (r"()(\[0-9]?)", {"-"}),
    ],
)
def test_prefilters_include_only_required_patterns(regex, clues):
    assert Rule("NAME", regex).clues == clues


@settings(max_examples=200, deadline=None, database=None)
@given(data=st.data())
def test_every_match_passes_prefilters(rules, data):
    rule = data.draw(st.sampled_from(rules))
    match = data.draw(st.from_regex(re.compile(rule.regex), fullmatch=True))
    assert re.search(rule.screening_pattern, match)
    assert all(re.search(pattern, match) for pattern in rule.clues)
