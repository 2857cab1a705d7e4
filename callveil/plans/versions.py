"""End-to-end pipeline for file versions in a folder that the pipeline also writes to.

The pipeline identifies its own writes by lineage, never by file name: it records the source and output digests before
replacing a file. An external upload named `x-redacted.wav` is therefore treated like any other recording, and a
recording that was muted in place is not reprocessed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.keys import copy_key_of, to_transcript_key
from callveil.objects import ObjectFolder
from callveil.operators.analysis import (
    analyze_files,
    is_analyzed,
    is_pii,
    redaction_requests,
)
from callveil.operators.audit import log_entries
from callveil.operators.files import apply_rewrites, inspect_files, plan_rewrites
from callveil.operators.intake import sampling_skip_reason, skip_self_written_files
from callveil.operators.mute_requests import (
    filter_accepted_requests,
    validate_mute_requests,
)
from callveil.operators.muting import MUTE_RESULT_COLUMNS
from callveil.operators.notifications import is_notified, outbox
from callveil.operators.redaction import redacted_documents
from callveil.plans.delivering import send_at_once
from callveil.plans.muting import manifest_rows, manifest_table
from callveil.plans.protecting import CallSource, is_failure
from callveil.plans.transcribing import transcript_table
from callveil.rules import Rule, select_rules
from callveil.scale.joins import bloom_filter_by_keys
from callveil.scale.tasks import repartition_across_cluster
from callveil.session import run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sinks.tables import Table
from callveil.sinks.transports import Transport
from callveil.sources.listing import modified_at

_WRITE_SCHEMA = "output_key string, output_sha256 string, written_ns bigint"


def assign_versions(
    df: DataFrame, history: Table, key_column: str, load: int
) -> DataFrame:
    """Add `version` to `df`: the key's maximum version in `history` before `load`, plus one. Keys must be unique."""
    previous_versions = bloom_filter_by_keys(
        history.read(f"{key_column} string, version int", load, near=df), df, key_column
    )
    latest = previous_versions.groupBy(key_column).agg(
        F.max("version").alias("version")
    )
    return df.join(latest, key_column, "left").withColumn(
        "version", F.zeroifnull("version") + 1
    )


@dataclass(frozen=True)
class VersionProtection:
    """Transcribes, redacts, mutes and sends notifications for each upload to `folder`. No audio is written elsewhere.

    Besides the tables of `Protection`, it writes `sightings` (every version seen, with its digest), `mute_plans` and
    `lineage` (every write, before and after), and `quarantine`. `outcomes` and `reports` have a row for each `version`
    of a key, whereas `transcripts` and `manifest` describe only its latest one. `calls` also gets each file's `sha256`.
    """

    folder: ObjectFolder
    calls: CallSource
    rules: Sequence[Rule]
    outputs: Outputs
    settings: Settings = DEFAULTS
    transport: Transport | None = None

    def __post_init__(self) -> None:
        select_rules(self.rules, self.settings.entity_types)

    @property
    def outcomes(self) -> Table:
        """The table of final outcomes, with one row per upload."""
        return self.outputs.table("outcomes").hashed_by("audio_key")

    @property
    def lineage(self) -> Table:
        """The table of all attempts to write a muted file, with their source and output digests."""
        return self.outputs.table("lineage").hashed_by("output_key")

    def run(self, new_files: DataFrame, load: int) -> DataFrame:
        """Run all stages on persisted `list_files` rows, and return the outcomes of those that are uploads.

        Each stage reads the previous stage's persisted output. Stages already completed for this `load` are skipped.
        """
        outputs = self.outputs
        observed_files = self._screen(new_files, load)
        is_upload = F.isnull("skip_reason") & (F.col("format") != v.SUPERSEDED)
        versioned = assign_versions(
            observed_files.filter(is_upload), self.outcomes, "audio_key", load
        )
        skip_reason = sampling_skip_reason(
            self.settings.sample_percent, self.settings.sample_seed
        )
        uploads = outputs.table("uploads").append(
            versioned.withColumn("skip_reason", skip_reason), load
        )
        reports = self._analyze(uploads, load)
        muted, _ = run_concurrently(
            outputs.spark,
            lambda: self._mute(reports, load),
            lambda: self._notify(reports, load),
        )
        outcomes = self.outcomes.append(
            self._account_for(uploads, reports, muted), load
        )

        unsuccessful = outcomes.filter(is_failure()).withColumnRenamed(
            "outcome", "reason"
        )
        failed = unsuccessful.filter(F.col("reason") != v.SKIPPED_BY_SAMPLING).select(
            "audio_key", "version", "reason"
        )
        skipped = observed_files.filter(~is_upload).withColumn(
            "reason", F.coalesce("skip_reason", "format")
        )
        audit_events = unsuccessful.unionByName(skipped, allowMissingColumns=True)
        audit_entries = log_entries(
            audit_events.withColumn("load", F.lit(load).cast("bigint")),
            "intake",
            "reason",
            "load",
        )
        run_concurrently(
            outputs.spark,
            lambda: self._update_manifest(uploads, muted, load),
            lambda: outputs.table("quarantine").append(failed, load),
            lambda: outputs.audit_log.append(audit_entries, load),
        )
        return outcomes

    def _screen(self, new_files: DataFrame, load: int) -> DataFrame:
        inspected = inspect_files(
            repartition_across_cluster(new_files, "key"), self.folder
        ).withColumn("received_at", modified_at())
        files = inspected.withColumnsRenamed({"key": "audio_key", "status": "format"})
        screened = skip_self_written_files(
            files,
            self._last_writes(new_files.select(F.col("key").alias("output_key")), load),
        )
        return self.outputs.table("sightings").append(screened, load)

    def _last_writes(self, keys: DataFrame, load: int) -> DataFrame:
        """Return the pipeline's latest write to each `output_key` before this load."""
        writes = bloom_filter_by_keys(
            self.lineage.read(_WRITE_SCHEMA, load, near=keys), keys, "output_key"
        )
        latest_write = F.max(F.struct("written_ns", "output_sha256")).alias("last")
        return (
            writes.groupBy("output_key")
            .agg(latest_write)
            .select("output_key", "last.*")
        )

    def _analyze(self, uploads: DataFrame, load: int) -> DataFrame:
        """Upsert each key's transcript, or remove it if the new upload has none, and analyze the stored transcripts."""
        settings = self.settings
        playable = uploads.filter(F.isnull("skip_reason") & (F.col("format") == v.OK))
        jobs = playable.select(
            "audio_key",
            F.lit(settings.default_language).alias("language_code"),
            "sha256",
        )
        documents = redacted_documents(self.calls(jobs), self.rules, settings).drop(
            "transcript_key"
        )
        keys = uploads.select(
            to_transcript_key(F.col("audio_key"), settings).alias("transcript_key"),
            "audio_key",
        )
        # Use a shuffle hash join: Spark estimates the documents' size from their source keys and would broadcast them.
        latest = keys.hint("shuffle_hash").join(documents, "audio_key", "left")
        stored = transcript_table(self.outputs).upsert(
            latest, load, removed=F.isnull("body")
        )
        analyzed = analyze_files(
            stored.select("transcript_key", "body"),
            replace(settings, legacy_keys=False),
        )
        upload_metadata = uploads.select(
            "audio_key", "version", "received_at", "sha256", "modified_ns"
        )
        return self.outputs.table("reports").append(
            analyzed.join(upload_metadata, "audio_key"), load
        )

    def _mute(self, reports: DataFrame, load: int) -> DataFrame:
        """Mute the recordings, and return one row per request with its `mute_status` and, if accepted, its lineage."""
        raw_requests = redaction_requests(
            reports, self.settings, keep=("version", "sha256", "modified_ns")
        )
        validated = validate_mute_requests(raw_requests.drop("transcript_key"))
        requests = self._with_output_key(filter_accepted_requests(validated))
        if self.settings.overwrite_original:
            requests = requests.withColumnRenamed("modified_ns", "replaces_ns")
        else:
            previous_writes = self._last_writes(requests, load).select(
                "output_key", F.col("written_ns").alias("replaces_ns")
            )
            requests = requests.drop("modified_ns").join(
                previous_writes, "output_key", "left"
            )
        plans = self.outputs.table("mute_plans").append(
            plan_rewrites(requests, self.folder).drop("sha256"), load
        )
        writes = self.lineage.append(apply_rewrites(plans, self.folder), load)
        rejected = validated.filter(F.isnotnull("error_code")).select(
            "audio_key", F.col("error_code").alias("status")
        )
        return writes.unionByName(rejected, allowMissingColumns=True).withColumnRenamed(
            "status", "mute_status"
        )

    def _with_output_key(self, df: DataFrame) -> DataFrame:
        key = F.col("audio_key")
        return df.withColumn(
            "output_key", key if self.settings.overwrite_original else copy_key_of(key)
        )

    def _notify(self, reports: DataFrame, load: int) -> None:
        queued = self.outputs.table("outbox").append(
            outbox(reports, self.settings, ["version"]), load
        )
        send_at_once(queued, self.transport, self.outputs, load)

    def _update_manifest(self, uploads: DataFrame, muted: DataFrame, load: int) -> None:
        manifest_entries = manifest_rows(
            muted.filter(F.col("mute_status") == v.MUTED),
            self.folder,
            "audio_key",
            "version",
        )
        latest = (
            self._with_output_key(uploads)
            .select("output_key")
            .join(manifest_entries, "output_key", "left")
        )
        manifest_table(self.outputs).upsert(latest, load, removed=F.isnull("audio_key"))

    def _account_for(
        self, uploads: DataFrame, reports: DataFrame, muted: DataFrame
    ) -> DataFrame:
        """Derive each upload's outcome from the first stage at which its processing stopped."""
        outcome = (
            F.when(F.isnotnull("skip_reason"), F.col("skip_reason"))
            .when(F.col("format") == v.UNREADABLE, v.UNREADABLE)
            .when(F.col("format") != v.OK, v.UNSUPPORTED_FORMAT)
            .when(is_pii(), F.coalesce("mute_status", F.lit(v.MUTING_OFF)))
            .otherwise(F.coalesce("status", F.lit(v.NOT_TRANSCRIBED)))
        )
        detection_count = F.when(
            is_analyzed(), F.zeroifnull(F.array_size("pii_detections"))
        ).alias("detections")
        results = reports.select("audio_key", "status", detection_count).join(
            muted.drop("version"), "audio_key", "left"
        )
        return uploads.join(results, "audio_key", "left").select(
            "audio_key",
            "version",
            "received_at",
            "sha256",
            outcome.alias("outcome"),
            "detections",
            *(
                F.when(F.col("mute_status") == v.MUTED, F.col(name)).alias(name)
                for name in MUTE_RESULT_COLUMNS
            ),
            is_notified(self.settings),
        )
