"""Index identifiers spoken in calls, storing only their keyed hashes, and group the calls that share them."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.spans import extract_digits, find_spans
from callveil.operators.calls import CALL_KEY, aggregate_calls
from callveil.rules import Rule
from callveil.scale.components import connected_components
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize

# Entity types that uniquely identify a person or household. Phone numbers are indexed but do not link calls, since
# unrelated callers may mention the same hotline.
LINKING_TYPES = ("BANK_ACCOUNT_NUMBER", "CREDIT_DEBIT_NUMBER", "EMAIL", "SSN")
INDEXED_TYPES = (*LINKING_TYPES, "PHONE")

IDENTIFIER_KEY = ("entity_type", "value_hash")

_NATIONAL_PHONE_DIGITS = 10


def identifier_hash(entity_type: Column, value: Column, secret: str) -> Column:
    """Return the SHA-256 of `secret:value` after normalizing the value's case, separators and country code.

    Without a secret, short numbers could be recovered from their hashes by brute force.
    """
    if not secret:
        raise ValueError("identifiers need a non-empty secret")
    normalized = (
        F.when(entity_type == "EMAIL", F.lower(value))
        .when(
            entity_type == "PHONE",
            F.right(extract_digits(value), F.lit(_NATIONAL_PHONE_DIGITS)),
        )
        .otherwise(extract_digits(value))
    )
    return F.sha2(F.concat(F.lit(f"{secret}:"), normalized), 256)


def identifier_mentions(
    calls: DataFrame,
    rules: Sequence[Rule],
    secret: str,
    entity_types: Sequence[str] = INDEXED_TYPES,
) -> DataFrame:
    """Count `mentions` per identifier and call. Values are hashed before the shuffle."""
    spans = find_spans(
        F.col("text"), [rule for rule in rules if rule.entity_type in entity_types]
    )
    value_hash = identifier_hash(F.col("entity_type"), F.col("value"), secret)
    hashed = calls.select(*CALL_KEY, F.inline(spans)).withColumn(
        "value_hash", value_hash
    )
    return hashed.groupBy(*IDENTIFIER_KEY, *CALL_KEY).agg(
        F.count("*").alias("mentions")
    )


def summarize_identifiers(mentions: DataFrame) -> DataFrame:
    """Count total mentions, distinct jobs and distinct recordings per identifier."""
    return mentions.groupBy(*IDENTIFIER_KEY).agg(
        F.sum("mentions").alias("mentions"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("audio_key").alias("audio_keys"),
    )


def find_calls(mentions: DataFrame, identifiers: DataFrame, secret: str) -> DataFrame:
    """Return the rows of the `mentions` index that match any plaintext `(entity_type, value)` in `identifiers`."""
    value_hash = identifier_hash(F.col("entity_type"), F.col("value"), secret)
    return mentions.join(
        identifiers.withColumn("value_hash", value_hash),
        list(IDENTIFIER_KEY),
        "left_semi",
    )


def link_calls(spoken_words: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Group jobs into connected components by shared identifiers, returning `job_id`, `group_id` and `group_size`.

    Each job is linked only to the smallest job id with the same identifier, so the number of edges grows linearly
    rather than quadratically with an identifier's mentions.
    """
    ephemeral_secret = secrets.token_hex(16)
    mention_counts = identifier_mentions(
        aggregate_calls(spoken_words), rules, ephemeral_secret, LINKING_TYPES
    )
    mentions = materialize(
        mention_counts.select(F.concat(*IDENTIFIER_KEY).alias("identifier"), "job_id")
    )
    anchors = mentions.groupBy("identifier").agg(F.min("job_id").alias("anchor"))
    edges = salted_lookup_join(
        mentions, anchors, "identifier", ["job_id"], "inner"
    ).filter(F.col("job_id") != F.col("anchor"))
    members = connected_components(edges.select("job_id", "anchor").distinct()).toDF(
        "job_id", "group_id"
    )

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("job_id", F.col("group_id"))
    linked_jobs = salted_lookup_join(
        members, group_sizes, "group_id", ["job_id"], "inner"
    ).unionByName(roots)
    jobs = spoken_words.select("job_id").distinct().join(linked_jobs, "job_id", "left")
    return jobs.select(
        "job_id",
        F.coalesce("group_id", "job_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
