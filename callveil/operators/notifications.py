"""Build and send notifications for reports that contain PII."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.keys import stable_id
from callveil.functions.times import to_utc_ntz
from callveil.operators.analysis import is_pii, report_document
from callveil.scale.tasks import repartition_across_cluster, add_computed_columns
from callveil.settings import Settings
from callveil.sinks.transports import Notification, Transport
from callveil.vocabulary import CHAT, CHAT_ALERT_FORMAT, WEBHOOK


def _alert_text(settings: Settings) -> Column:
    return F.format_string(
        CHAT_ALERT_FORMAT, "audio_key", F.lit(settings.transcripts_bucket)
    )


def _message_columns(
    channel: str, settings: Settings, occasion: Sequence[str]
) -> list[Column]:
    """Return a channel's ID and body columns. The ID is stable across reruns and changes when the findings do."""
    payload = (
        report_document()
        if channel == WEBHOOK
        else F.struct(_alert_text(settings).alias("text"))
    )
    id_fields = F.struct(
        "transcript_key", "transcript_text", "pii_detections", *occasion
    )
    return [
        stable_id(F.lit(channel), id_fields).alias("notification_id"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("body"),
    ]


def configured_channels(settings: Settings) -> list[str]:
    """Return the channels that have a URL configured."""
    return [
        channel
        for channel, url in ((WEBHOOK, settings.webhook_url), (CHAT, settings.chat_url))
        if url
    ]


def is_notified(settings: Settings) -> Column:
    """Return the `notified` column: whether a row's `status` produces an outbox entry; never null."""
    return (
        is_pii().eqNullSafe(True) & F.lit(bool(configured_channels(settings)))
    ).alias("notified")


def webhook_payloads(reports: DataFrame, settings: Settings) -> DataFrame:
    """Return the full report as JSON for each transcript with PII; empty if no webhook URL is configured."""
    to_notify = reports.filter(
        is_pii() & F.lit(WEBHOOK in configured_channels(settings))
    )
    return to_notify.select("transcript_key", *_message_columns(WEBHOOK, settings, ()))


def chat_alerts(reports: DataFrame, settings: Settings) -> DataFrame:
    """Return a short alert, without transcript text, per transcript with PII; empty if no chat URL is configured."""
    to_notify = reports.filter(is_pii() & F.lit(CHAT in configured_channels(settings)))
    notification_id, body = _message_columns(CHAT, settings, ())
    return to_notify.select(
        "transcript_key",
        "audio_key",
        notification_id,
        _alert_text(settings).alias("alert_text"),
        body,
    )


def outbox(
    reports: DataFrame, settings: Settings, occasion: Sequence[str] = ()
) -> DataFrame:
    """Build the notifications for all configured channels in one pass over the reports.

    Reports that differ in their `occasion` columns get separate notifications, even with the same findings. Those
    columns are included in the output.
    """
    messages = [
        F.struct(F.lit(c).alias("channel"), *_message_columns(c, settings, occasion))
        for c in (WEBHOOK, CHAT)
    ]
    rows = reports.filter(is_pii()).select(
        *occasion, "transcript_key", "audio_key", F.inline(F.array(*messages))
    )
    return rows.filter(F.col("channel").isin(configured_channels(settings)))


def is_delivered() -> Column:
    """Return whether a row's `http_status` is 2xx; never null."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def delivery_outcome() -> Column:
    """Return `SENT` or `FAILED` based on a receipt's `http_status`."""
    return F.when(is_delivered(), "SENT").otherwise("FAILED")


def send(notifications: DataFrame, transport: Transport) -> DataFrame:
    """Send each notification through the transport and replace its `body` with a delivery receipt.

    Notifications are partitioned by report, so one task sends all of a report's notifications, webhook first. Receipts
    for successful deliveries include `body_sha256`. Exceptions are recorded in `failure` and do not fail the job.
    Sending is a side effect of evaluation, so materialize the result to avoid sending twice.
    """

    def try_send(notification_id: str, channel: str, body: str) -> dict:
        try:
            return {
                "http_status": int(
                    transport(Notification(notification_id, channel, body))
                )
            }
        except Exception as exc:
            return {"failure": f"{type(exc).__name__}: {exc}"}

    report_columns = [
        name for name in notifications.columns if name not in Notification._fields
    ]
    ordered = repartition_across_cluster(
        notifications, *report_columns
    ).sortWithinPartitions(*report_columns, F.col("channel") != WEBHOOK)
    hashed = ordered.withColumn("body_sha256", F.sha2("body", 256))
    receipts = add_computed_columns(
        hashed,
        try_send,
        Notification._fields,
        "http_status int, failure string",
        ["body"],
    )
    delivered_digest = F.when(is_delivered(), F.col("body_sha256"))
    return receipts.withColumns(
        {
            "body_sha256": delivered_digest,
            "attempted_at": to_utc_ntz(F.current_timestamp()),
        }
    )
