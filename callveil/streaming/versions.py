"""Watch folders in which files are overwritten, and process each file version exactly once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callveil.objects import ObjectFolder
from callveil.operators.analysis import analyze_files
from callveil.plans.protecting import CallSource
from callveil.plans.versions import VersionProtection, assign_versions
from callveil.rules import Rule
from callveil.scale.tasks import repartition_across_cluster
from callveil.session import materialize, qualify_path
from callveil.settings import Settings
from callveil.sinks.outputs import Outputs
from callveil.sinks.transports import Transport
from callveil.sources.buckets import Bucket
from callveil.sources.folders import with_bodies
from callveil.sources.versions import Watch, watch_versions
from callveil.streaming.folders import acting_on_reports
from callveil.streaming.runner import FINISHED_LOADS, start_batches


def start_version_stream(
    folder: ObjectFolder,
    suffix: str,
    outputs: Outputs,
    process_load: Callable[[DataFrame, int], object],
    watch: Watch,
) -> StreamingQuery:
    """Append newly discovered file versions to the `arrivals` table, and call `process_load` on each load.

    `process_load` should use the load id for its writes. An interrupted load is reprocessed before any new load, so
    any files it wrote to the folder are recorded by then. A scan with no new versions writes nothing. A version that
    is overwritten before any scan sees it is never processed or recorded.
    """
    arrivals = outputs.table("arrivals").hashed_by("key")
    progress = ObjectFolder(outputs.root)

    def commit_load(versions: DataFrame, load_id: int) -> None:
        process_load(arrivals.append(versions, load_id), load_id)
        progress.write(FINISHED_LOADS, b"%d" % (load_id + 1))

    def on_scan(listing: DataFrame, _: int) -> None:
        for pending_load_id in range(
            int(progress.read(FINISHED_LOADS) or 0), arrivals.next_load()
        ):
            commit_load(listing.limit(0), pending_load_id)
        new_versions = materialize(arrivals.unseen(listing, listing.columns))
        num_loads = math.ceil(new_versions.count() / watch.files_per_load)
        for shard in range(num_loads):
            commit_load(
                new_versions.filter(F.pmod(F.xxhash64("key"), num_loads) == shard),
                arrivals.next_load(),
            )

    return start_batches(
        watch_versions(outputs.spark, folder, suffix, watch),
        on_scan,
        outputs,
        watch.every,
    )


def start_protecting_versions(
    folder: str,
    call_source: CallSource,
    rules: Sequence[Rule],
    outputs: Outputs,
    settings: Settings,
    transport: Transport | None = None,
    watch: Watch = Watch(),
) -> StreamingQuery:
    """Run `VersionProtection` on every upload to `folder`, including new calls that overwrite an existing key.

    With `settings.overwrite_original` a recording is muted in place; otherwise a muted copy is written next to it.
    """
    audio_folder = ObjectFolder(qualify_path(outputs.spark, folder))
    protection = VersionProtection(
        audio_folder, call_source, rules, outputs, settings, transport
    )
    return start_version_stream(
        audio_folder, settings.audio_suffix, outputs, protection.run, watch
    )


def start_analyzing_versions(
    folder: str,
    outputs: Outputs,
    settings: Settings,
    recordings: Bucket | None = None,
    transport: Transport | None = None,
    watch: Watch = Watch(),
) -> StreamingQuery:
    """Like `stream_transcripts`, but for every transcript `version` in `folder`. Empty files produce error reports."""
    transcripts = ObjectFolder(qualify_path(outputs.spark, folder))
    reports = outputs.table("reports").hashed_by("transcript_key")
    process_reports = acting_on_reports(
        outputs, settings, recordings, transport, ["version"]
    )

    def process_load(arrivals: DataFrame, load_id: int) -> None:
        versioned = assign_versions(
            arrivals.withColumnRenamed("key", "transcript_key"),
            reports,
            "transcript_key",
            load_id,
        )
        files = with_bodies(
            repartition_across_cluster(versioned, "transcript_key"), transcripts
        )
        process_reports(
            reports.append(analyze_files(files, settings), load_id), load_id
        )

    return start_version_stream(
        transcripts, settings.transcript_suffix, outputs, process_load, watch
    )
