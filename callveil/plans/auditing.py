"""Build a single audit log of skips, job outcomes and failures across all stages."""

from functools import reduce

from pyspark.sql import DataFrame

from callveil.operators import audit
from callveil.operators.analysis import requested_reports
from callveil.operators.events import deduplicate_records
from callveil.operators.intake import (
    jobs_for_requests,
    jobs_for_uploads,
    screen_uploads,
)
from callveil.operators.mute_requests import validate_mute_requests
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sources.buckets import Bucket


def audit_log(
    *,
    records: DataFrame,
    transcribe_requests: DataFrame,
    analyze_requests: DataFrame,
    mute_requests: DataFrame,
    recordings: Bucket,
    transcripts: Bucket,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append entries not already in the `audit_log` table, and return the full log.

    The duplicate check reads only the stages and days present in the incoming entries.
    """
    uploads = materialize(deduplicate_records(screen_uploads(records, settings)))
    statuses = requested_reports(analyze_requests, transcripts, settings).select(
        "audio_key", "status"
    )
    stage_entries = [
        audit.intake_entries(jobs_for_uploads(uploads, recordings, settings)),
        audit.backfill_entries(
            jobs_for_requests(transcribe_requests, recordings, settings)
        ),
        audit.analysis_entries(
            salted_lookup_join(
                analyze_requests, statuses, "audio_key", ["request_id"], "inner"
            )
        ),
        audit.mute_entries(validate_mute_requests(mute_requests)).distinct(),
    ]
    log_table = outputs.audit_log
    return log_table.read(
        log_table.append_new(
            reduce(DataFrame.unionByName, stage_entries), audit.LOG_KEY
        ).schema
    )
