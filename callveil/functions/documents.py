"""Strict JSON parsing and field extraction for transcript documents.

`items` holds a transcript's items as raw JSON strings. Only a few percent are tags, so these functions prefilter
with a substring check and parse only the candidates.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from callveil import schemas
from callveil.functions.arrays import bind, or_empty
from callveil.vocabulary import TAG

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}
_ENTRIES, _SEAL = (f"{name}_{secrets.token_hex(12)}" for name in ("values", "seal"))
_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_BARE_CONFIDENCE = (
    r'"confidence"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)
# Fast path: most items have one alternative and no escapes or other brackets, so they can be validated without parsing.
_FLAT = r"[^{}\[\]\\]*+"
_PLAIN_ITEM = rf'\A\{{{_FLAT}(?<=[{{,]"alternatives":)\[\{{{_FLAT}\}}\](?!(?s:.*)alternatives){_FLAT}\}}\z'
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'


def parse_json_object(body: Column, schema: str) -> Column:
    """Parse `body` into a struct matching `schema`, returning null unless it is exactly one JSON object.

    On its own, `from_json` ignores trailing text and returns the leading fields of a truncated object, so a
    malformed transcript could appear clean. The body is therefore parsed as the first element of a two-element
    array, followed by a sentinel. The array and sentinel field names are random, so a body that closes the array
    can neither forge the sentinel nor reopen the array. The rare records flagged as corrupt are parsed again to
    distinguish syntax errors from type mismatches, where the affected field is simply null.
    """
    envelope = F.concat(
        F.lit(f'{{"{_ENTRIES}":['), body, F.lit(f',{{"{_SEAL}":true}}]}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        entries = parsed[_ENTRIES]
        has_sentinel = (F.array_size(entries) == 2) & F.get(entries, 1)[_SEAL]
        is_well_formed = (
            parsed["irregular"].isNull()
            | F.try_parse_json(parsed["irregular"]).isNotNull()
        )
        return F.when(
            has_sentinel & is_well_formed, F.get(entries, 0).dropFields(_SEAL)
        )

    entry_schema = StructType.fromDDL(schema).add(_SEAL, "boolean")
    envelope_schema = (
        StructType().add(_ENTRIES, ArrayType(entry_schema)).add("irregular", "string")
    )
    return bind(F.from_json(envelope, envelope_schema, _STRICT), unwrap_if_valid)


def parse_outline(body: Column, verbatim: bool = False) -> Column:
    """Parse a transcript with `parse_json_object`, keeping items as text. `verbatim` preserves confidence formatting.

    The parser returns both a string's content and an object's JSON as text, so quotes inside string items are replaced
    to keep them from being mistaken for objects. Such quotes must be escaped, so only bodies with escaped quotes are
    parsed again with the escapes replaced. An item that still contains a quote is not a string.
    """
    has_escaped_quote = body.contains('\\"') | body.contains("\\u0022")
    sanitized = F.from_json(
        F.regexp_replace(body, _ESCAPED_QUOTE_OR_BACKSLASH, "_"),
        schemas.TRANSCRIPT_OUTLINE,
        _STRICT,
    )

    def sanitize_if_string(item: Column, sanitized_item: Column) -> Column:
        return F.when(sanitized_item.contains('"'), item).otherwise(sanitized_item)

    def sanitize_string_items(document: Column) -> Column:
        items = document["results"]["items"]
        safe_items = F.when(
            has_escaped_quote,
            F.zip_with(items, sanitized["results"]["items"], sanitize_if_string),
        )
        return document.withField("results.items", F.coalesce(safe_items, items))

    document = parse_json_object(
        quote_confidences(body) if verbatim else body, schemas.TRANSCRIPT_OUTLINE
    )
    return bind(document, sanitize_string_items)


def quote_confidences(body: Column) -> Column:
    """Quote numeric confidence values so the parser does not reformat them (e.g. 0.90 to 0.9)."""
    return F.regexp_replace(body, _BARE_CONFIDENCE, '"confidence":"$1"')


def may_contain_tag(body: Column, tag: str = TAG) -> Column:
    """Check without parsing whether JSON text could contain the tag, either literally or with Unicode escapes."""
    return body.contains(tag) | body.contains("\\u00")


def to_number(text: Column) -> Column:
    """Cast a decimal string to double, returning null for anything else, including `NaN`."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def get_transcript_text(document: Column) -> Column:
    """Return the full text of a parsed transcript, using only the first `transcripts` entry."""
    return F.get(document["results"]["transcripts"], 0)["transcript"]


def parse_item(item_json: Column) -> Column:
    """Parse one transcript item into a struct."""
    return F.from_json(item_json, schemas.TRANSCRIPT_ITEM)


def salvage_item(item_json: Column) -> Column:
    """Parse an item like `parse_item`, without letting a non-object alternative null out the whole array."""

    def parse_alternative(alt_json: Column) -> Column:
        return F.get(
            parse_item(F.concat(F.lit('{"alternatives":['), alt_json, F.lit("]}")))[
                "alternatives"
            ],
            0,
        )

    fallback = F.transform(
        F.from_json(item_json, "alternatives array<string>")["alternatives"],
        parse_alternative,
    )
    return bind(
        parse_item(item_json),
        lambda item: item.withField(
            "alternatives", F.coalesce(item["alternatives"], fallback)
        ),
    )


def is_tag_item(item: Column, tag: str = TAG) -> Column:
    """Check whether any alternative of a parsed item exactly matches the tag. Never returns null."""
    return F.array_contains(item["alternatives"]["content"], tag).eqNullSafe(True)


def get_item_content(item: Column) -> Column:
    """Return the content of a parsed item's first alternative."""
    return F.get(item["alternatives"], 0)["content"]


def get_first_entity_type(alternative: Column) -> Column:
    """Return the entity type of an alternative's first redaction."""
    return F.get(alternative["redactions"], 0)["type"]


def find_tagged_items(items: Column, tag: str = TAG) -> Column:
    """Return the tagged items with their 0-based index (`place`), raw timestamps and matching alternatives (`tags`)."""

    def to_struct(item: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"),
            item["start_time"].alias("start_time"),
            item["end_time"].alias("end_time"),
            F.filter(
                item["alternatives"], lambda alternative: alternative["content"] == tag
            ).alias("tags"),
        )

    def parse_candidate(item_json: Column, index: Column) -> Column:
        return F.when(
            may_contain_tag(item_json, tag),
            bind(parse_item(item_json), lambda item: to_struct(item, index)),
        )

    return or_empty(
        F.filter(
            F.transform(items, parse_candidate),
            lambda item: F.array_size(item["tags"]) > 0,
        )
    )


def extract_detections(items: Column, tag: str = TAG) -> Column:
    """Return one detection per tagged alternative with its item's raw timestamps, preserving order and duplicates."""

    def to_detections(item: Column) -> Column:
        return F.transform(
            item["tags"],
            lambda alternative: F.struct(
                alternative["content"].alias("type"),
                item["start_time"].alias("start_time"),
                item["end_time"].alias("end_time"),
                alternative["redactions"].alias("redactions"),
            ),
        )

    return F.flatten(F.transform(find_tagged_items(items, tag), to_detections))


def has_missing_elements(items: Column) -> Column:
    """Check whether the items array, any item, its alternatives array or any alternative is missing."""

    def is_incomplete(item_json: Column) -> Column:
        has_null = F.exists(
            parse_item(item_json)["alternatives"],
            lambda alternative: alternative.isNull(),
        )
        return F.when(item_json.rlike(_PLAIN_ITEM), False).otherwise(
            F.coalesce(has_null, F.lit(True))
        )

    return items.isNull() | F.exists(items, is_incomplete)
