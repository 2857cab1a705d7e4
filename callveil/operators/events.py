"""Parse storage notifications into event records and route each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import schemas
from callveil.functions.arrays import evaluate_once
from callveil.functions.documents import parse_json_object
from callveil.functions.keys import to_transcript_key
from callveil.functions.times import parse_instant
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import BAD_JSON, CREATED_EVENT, REMOVED_EVENT, STORAGE_SOURCE

RECORD_KEY = ("delivery_id", "record_pos")
EVENT_KEY = ("bucket_name", "object_key", "event_name", "event_time")

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def unpack_deliveries(deliveries: DataFrame, any_offset: bool = False) -> DataFrame:
    """Parse each delivery body into one typed row per record, without shuffling or deduplicating.

    A body with no records yields one row with a null `record_pos` and the reason in `body_problem`. The object store
    writes UTC timestamps, so any other offset yields a null `event_time` unless `any_offset` is set.
    """
    parsed = deliveries.select(
        "delivery_id",
        "received_at",
        F.col("body").isNull().alias("bodiless"),
        evaluate_once(
            parse_json_object(F.col("body"), schemas.STORAGE_NOTIFICATION)
        ).alias("notification"),
    )
    records = parsed.select(
        "delivery_id",
        "received_at",
        F.when(F.col("bodiless"), "NO_BODY")
        .when(F.isnull("notification"), BAD_JSON)
        .alias("unreadable"),
        F.posexplode_outer("notification.Records").alias("record_pos", "record"),
    )
    key = F.col("record.s3.object.key")
    return records.select(
        *RECORD_KEY,
        "received_at",
        parse_instant(F.col("record.eventTime"), any_offset).alias("event_time"),
        F.col("record.eventSource").alias("event_source"),
        F.col("record.eventName").alias("event_name"),
        F.col("record.userIdentity.principalId").alias("principal_id"),
        F.col("record.s3.bucket.name").alias("bucket_name"),
        key.alias("object_key"),
        F.when(~key.rlike(_INVALID_ESCAPE_PATTERN), F.try_url_decode(key)).alias(
            "decoded_key"
        ),
        F.col("record.s3.object.size").try_cast("bigint").alias("size_bytes"),
        F.when(
            F.isnull("record_pos"), F.coalesce("unreadable", F.lit("NO_RECORDS"))
        ).alias("body_problem"),
    )


def drop_empty_deliveries(unpacked: DataFrame) -> DataFrame:
    """Drop the placeholder rows for deliveries with no records."""
    return unpacked.filter(F.col("record_pos").isNotNull()).drop("body_problem")


def event_records(deliveries: DataFrame) -> DataFrame:
    """Return all records without deduplication, for jobs that tolerate duplicates."""
    return drop_empty_deliveries(unpack_deliveries(deliveries))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records caused by redelivery. Filter first, since this shuffles."""
    return records.dropDuplicates(list(RECORD_KEY))


def read_object_events(deliveries: DataFrame) -> DataFrame:
    """Return one row per record of each distinct delivery, regardless of source, bucket, event name or UTC offset."""
    return deduplicate_records(
        drop_empty_deliveries(unpack_deliveries(deliveries, any_offset=True))
    )


def is_storage_event() -> Column:
    """Return whether the record came from the object store. Never null."""
    return F.col("event_source").eqNullSafe(STORAGE_SOURCE)


def is_creation() -> Column:
    """Return whether the record is an object creation or overwrite event."""
    return is_storage_event() & F.col("event_name").startswith(CREATED_EVENT)


def is_removal() -> Column:
    """Return whether the record is an object deletion event."""
    return is_storage_event() & F.col("event_name").startswith(REMOVED_EVENT)


def is_upload(settings: Settings = DEFAULTS) -> Column:
    """Return whether the record is a creation event for a recording."""
    return _is_created_in(settings.audio_bucket, settings.audio_suffix)


def is_transcript_arrival(settings: Settings = DEFAULTS) -> Column:
    """Return whether the record is a creation event for a transcript."""
    return _is_created_in(settings.transcripts_bucket, settings.transcript_suffix)


def _is_created_in(bucket: str, suffix: str) -> Column:
    return (
        is_creation()
        & (F.col("bucket_name") == bucket)
        & F.col("object_key").endswith(suffix)
    )


def is_self_written(settings: Settings = DEFAULTS) -> Column:
    """Return whether the object was written by the muting step. Never null."""
    return F.coalesce(
        F.col("principal_id").contains(settings.writer_name), F.lit(False)
    )


def event_object_key(settings: Settings = DEFAULTS) -> Column:
    """Return the URL-decoded object key if `decode_event_keys` is set and decoding succeeded, else the raw key."""
    return (
        F.coalesce("decoded_key", "object_key")
        if settings.decode_event_keys
        else F.col("object_key")
    )


def route_events(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `route`: `rejected`, `transcribe`, `analyze` or `ignored`. Each record is routed independently."""
    route = (
        F.when(~is_storage_event(), "rejected")
        .when(is_upload(settings) & F.lit(settings.auto_transcribe), "transcribe")
        .when(is_transcript_arrival(settings), "analyze")
        .otherwise("ignored")
    )
    return records.withColumn("route", route)


def upload_timeline(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return timestamped external uploads and transcript arrivals, keyed by their shared `transcript_key`.

    `audio_key` is null where `is_arrival` is true.
    """
    is_external_upload = is_upload(settings) & ~is_self_written(settings)
    key = event_object_key(settings)
    return records.filter(
        (is_external_upload | is_transcript_arrival(settings))
        & F.isnotnull("event_time")
    ).select(
        F.when(is_external_upload, to_transcript_key(key, settings))
        .otherwise(key)
        .alias("transcript_key"),
        F.when(is_external_upload, key).alias("audio_key"),
        "event_time",
        (~is_external_upload).alias("is_arrival"),
    )


def delivery_error_reason() -> Column:
    """Return the error code for an `unpack_deliveries` row that is not an object store record, else null."""
    return F.coalesce("body_problem", F.when(~is_storage_event(), "FOREIGN_SOURCE"))


def event_error_reason() -> Column:
    """Return the error code for an `unpack_deliveries` row with a delivery error or missing key field, else null."""
    return F.coalesce(
        delivery_error_reason(),
        *(F.when(F.isnull(name), f"NO_{name.upper()}") for name in EVENT_KEY),
    )


def rejected_records(unpacked: DataFrame, reason: Column) -> DataFrame:
    """Return a quarantine row for each invalid record, with its record key, `received_at` and `reason`."""
    return unpacked.filter(reason.isNotNull()).select(
        *RECORD_KEY, "received_at", reason.alias("reason")
    )
