"""Generate reports for the whole transcript store or for on-demand requests."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.operators.analysis import (
    analysis_errors,
    analyze_files,
    reports_needing_review,
    report_document,
    requested_reports,
)
from callveil.operators.audit import LOG_KEY, analysis_entries
from callveil.operators.notifications import outbox
from callveil.operators.sentiment import SCORE_COLUMNS, Scorer, sentiment_section
from callveil.plans.delivering import send_at_once
from callveil.reports.assurance import consistency_findings
from callveil.reports.audibility import NO_AUDIO, SILENT, audible_pii
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sinks.transports import Transport
from callveil.sources.buckets import Bucket

logger = logging.getLogger(__name__)


def analyze_transcript_store(
    files: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild and return the `reports` table. Write errors to `quarantine` and suspect clean reports to `review`."""
    reports = outputs.table("reports").refresh(analyze_files(files, settings))
    run_concurrently(
        outputs.spark,
        lambda: outputs.table("quarantine").refresh(analysis_errors(reports)),
        lambda: outputs.table("review").refresh(reports_needing_review(reports)),
    )
    return reports


def dispatch_notifications(
    reports: DataFrame,
    outputs: Outputs,
    settings: Settings,
    transport: Transport | None,
    load_id: int,
    key_columns: Sequence[str] = (),
) -> None:
    """Dispatch notifications for a stored batch of reports, using `key_columns` to distinguish the reports.

    PII notifications are queued in `outbox` and sent through `transport` if one is provided. Missing and unreadable
    transcripts are written to `quarantine`, and suspect clean ones to `review`.
    """

    def notify() -> None:
        queued = outputs.table("outbox").append(
            outbox(reports, settings, key_columns), load_id
        )
        send_at_once(queued, transport, outputs, load_id)

    run_concurrently(
        outputs.spark,
        notify,
        lambda: outputs.table("quarantine").append(
            analysis_errors(reports, *key_columns), load_id
        ),
        lambda: outputs.table("review").append(
            reports_needing_review(reports, *key_columns), load_id
        ),
    )


def analyze_on_demand(
    requests: DataFrame,
    transcripts: Bucket,
    scorer: Scorer,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the report for each request's recording, without muting audio or sending notifications.

    Each transcript is parsed and scored once, regardless of how often it is requested. Results are upserted into
    `answers` and appended to `responses` as one JSON line per request. All errors are logged to `audit_log`.
    """
    reports = _with_sentiment(
        materialize(requested_reports(requests, transcripts, settings)),
        scorer,
        settings,
    )
    matched = salted_lookup_join(
        requests, reports, "audio_key", ["request_id"], "inner"
    )
    answers = outputs.keyed_table("answers", "request_id").upsert(matched)
    responses = answers.select(
        "request_id", report_document(sentiment_section()).alias("report")
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.table("responses", "json").append_new(
            responses, ["request_id"]
        ),
        lambda: outputs.audit_log.append_new(analysis_entries(answers), LOG_KEY),
    )
    return answers


def _with_sentiment(
    reports: DataFrame, scorer: Scorer, settings: Settings
) -> DataFrame:
    """Add sentiment scores to reports with text. Scoring runs eagerly so that a failure falls back to null sentiment."""
    if settings.sentiment:
        texts = reports.filter(F.isnotnull("transcript_text")).select(
            "transcript_key", "transcript_text"
        )
        try:
            scores = scorer(texts).select("transcript_key", "sentiment", *SCORE_COLUMNS)
            return reports.join(materialize(scores), "transcript_key", "left")
        except Exception as exc:
            logger.error(
                "Sentiment scoring failed with %s; the reports go without it",
                type(exc).__name__,
            )
    null_scores = {name: F.lit(None).cast("double") for name in SCORE_COLUMNS}
    return reports.withColumns({"sentiment": F.lit(None).cast("string"), **null_scores})


def audit_transcript_consistency(
    files: DataFrame,
    recordings: Bucket,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and return the `review` table of transcripts that are inconsistent internally or with their audio."""
    return outputs.table("review").refresh(
        consistency_findings(files, recordings, settings)
    )


def trace_audible_pii(
    reviews: DataFrame,
    spoken_words: DataFrame,
    recordings: Bucket,
    transcripts: Bucket,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and return the `findings` table from `audible_pii`. Also write potentially audible PII to `review`."""
    findings = outputs.table("findings").refresh(
        audible_pii(reviews, spoken_words, recordings, transcripts, settings)
    )
    outputs.table("review").refresh(
        findings.filter(~F.col("finding").isin(NO_AUDIO, SILENT))
    )
    return findings
