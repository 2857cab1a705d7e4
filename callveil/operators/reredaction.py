"""Redact PII that the speech service missed in stored transcript documents."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import schemas
from callveil.functions.arrays import bind, merge_ranges, evaluate_once, or_empty
from callveil.functions.documents import get_item_content, parse_json_object
from callveil.functions.spans import find_spans, replace_with_tags
from callveil.operators.calls import is_word
from callveil.operators.redaction import spans_to_word_ranges
from callveil.rules import Rule
from callveil.scale.tasks import add_computed_columns
from callveil.vocabulary import REDACTION_CATEGORY, TAG


def find_corrections(
    files: DataFrame, rules: Sequence[Rule], tag: str = TAG
) -> DataFrame:
    """Add the corrections that the rules would make to each file's `body`, without a shuffle.

    `versions` holds each redacted text with its number of new `tags`, and is null for files without transcript text.
    `hits` holds the index (`place`) and `entity_type` of each item that overlaps a span in the items' joined text.
    """

    def redact_transcript(text: Column) -> Column:
        def build_version(merged: Column) -> Column:
            return F.struct(
                replace_with_tags(text, merged, tag).alias("text"),
                F.size(merged).alias("tags"),
            )

        return bind(merge_ranges(find_spans(text, rules)), build_version)

    def find_hits(words: Column) -> Column:
        def range_to_hits(word_range: Column) -> Column:
            covered_words = F.slice(
                words,
                word_range["first"] + 1,
                word_range["last"] - word_range["first"] + 1,
            )
            finding = word_range.dropFields("first", "last")
            return F.transform(
                covered_words, lambda word: finding.withField("place", word["place"])
            )

        def spans_to_hits(spans: Column) -> Column:
            return or_empty(
                F.when(
                    F.size(spans) > 0,
                    F.flatten(
                        F.transform(spans_to_word_ranges(words, spans), range_to_hits)
                    ),
                )
            )

        return bind(
            find_spans(F.array_join(words["content"], " "), rules), spans_to_hits
        )

    def to_word(item: Column, index: Column) -> Column:
        return F.struct(index.alias("place"), get_item_content(item).alias("content"))

    parsed = files.select(
        "*",
        evaluate_once(
            parse_json_object(F.col("body"), schemas.TRANSCRIPT)["results"]
        ).alias("results"),
    )
    texts = F.col("results.transcripts.transcript")
    words = F.filter(
        or_empty(F.transform("results.items", to_word)),
        lambda word: is_word(word["content"]),
    )
    versions = F.when(
        F.get(texts, 0).isNotNull(), F.transform(texts, redact_transcript)
    )
    corrections = evaluate_once(
        F.struct(versions.alias("versions"), bind(words, find_hits).alias("hits"))
    )
    return parsed.select(*files.columns, corrections.alias("found")).select(
        *files.columns, "found.*"
    )


def needs_correction() -> Column:
    """Return whether a row from `find_corrections` has transcript text and anything to redact; never null."""
    has_new_tags = F.exists("versions", lambda version: version["tags"] > 0)
    return F.isnotnull("versions") & (has_new_tags | (F.size("hits") > 0))


def apply_corrections(corrections: DataFrame, tag: str = TAG) -> DataFrame:
    """Rewrite the `body` of each row matching `needs_correction`, leaving all other fields unchanged."""
    inputs = ["old_body", "versions", "hits"]
    to_correct = corrections.filter(needs_correction()).withColumnRenamed(
        "body", "old_body"
    )
    return add_computed_columns(
        to_correct,
        partial(_rewrite_document, tag=tag),
        inputs,
        "body string",
        drop=["old_body"],
    )


class _RawJson(str):
    """A JSON fragment that is serialized verbatim, such as a number in its original format."""


def _rewrite_document(
    body: str, versions: list[dict], hits: list[dict], tag: str
) -> dict:
    document = json.loads(body, parse_int=_RawJson, parse_float=_RawJson)
    for transcript, version in zip(document["results"]["transcripts"], versions):
        if version["tags"]:
            transcript["transcript"] = version["text"]
    redactions = {}
    for hit in sorted(hits, key=lambda hit: (hit["entity_type"], hit["confidence"])):
        redaction = {
            "confidence": str(hit["confidence"]),
            "type": hit["entity_type"],
            "category": REDACTION_CATEGORY,
        }
        redactions.setdefault(hit["place"], {})[hit["entity_type"]] = redaction
    for index, by_type in redactions.items():
        document["results"]["items"][index]["alternatives"] = [
            {"content": tag, "redactions": [*by_type.values()]}
        ]
    return {"body": _serialize_json(document)}


def _serialize_json(document: dict) -> str:
    """Serialize JSON iteratively, so deeply nested documents that Spark accepted cannot hit the recursion limit here."""
    fragments, stack = [], [document]
    while stack:
        value = stack.pop()
        if isinstance(value, dict | list):
            is_object = isinstance(value, dict)
            fragments.append("{" if is_object else "[")
            stack.append(_RawJson("}" if is_object else "]"))
            for index, entry in reversed(list(enumerate(value))):
                prefix = ("," if index else "") + (
                    f"{json.dumps(entry)}:" if is_object else ""
                )
                stack += [value[entry] if is_object else entry, _RawJson(prefix)]
        else:
            fragments.append(
                value if isinstance(value, _RawJson) else json.dumps(value)
            )
    return "".join(fragments)
