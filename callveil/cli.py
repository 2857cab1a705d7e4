"""Command-line interface: list and run queries, or run a job with custom settings and an output folder."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from callveil.objects import ObjectFolder
from callveil.operators.mute_requests import (
    deduplicate_requests,
    requested_intervals,
    validate_mute_requests,
)
from callveil.operators.sentiment import score_sentiment
from callveil.plans import (
    analyzing,
    delivering,
    indexing,
    inventory,
    long_recordings,
    muting,
    protecting,
)
from callveil.queries.catalog import QUERIES
from callveil.session import build_session, qualify_path, get_scratch_dir
from callveil.settings import Settings
from callveil.sinks.outputs import Outputs
from callveil.sinks.transports import HttpTransport, Transport
from callveil.sources.buckets import Bucket, FolderBucket
from callveil.sources.versions import Watch
from callveil.sources.warehouse import Warehouse
from callveil.streaming import automatic, folders, versions


@dataclass(frozen=True)
class Deployment:
    """The inputs, outputs and settings configured on the command line. Each public method is a job."""

    tables: Warehouse
    recordings: Bucket
    transcripts: Bucket
    outputs: Outputs
    settings: Settings
    every: str | None
    files_per_batch: int | None
    transport: Transport | None

    def protect_uploads(self) -> None:
        """Stream: for each upload event, transcribe and mute the recording, then write to the outbox."""
        automatic.start_protecting_uploads(
            self._deliveries(), self._protection(), self.every
        ).awaitTermination()

    def auto_transcribe(self) -> None:
        """Stream: start a transcription job for each upload event."""
        automatic.start_auto_transcribe(
            self._deliveries(), self.recordings, self.outputs, self.settings, self.every
        ).awaitTermination()

    def auto_analyze(self) -> None:
        """Stream: for each transcript event, analyze the transcript, mute the recording, and write to the outbox."""
        buckets = self.transcripts, self.recordings
        automatic.start_auto_analyze(
            self._deliveries(),
            *buckets,
            self.outputs,
            self.settings,
            self.every,
            self.transport,
        ).awaitTermination()

    def protect_folder(self) -> None:
        """Stream: write a muted copy next to each new recording in the --audio folder."""
        root = self._audio_folder().root
        pipeline = self._protection()
        trigger_args = (self.every, self.files_per_batch)
        folders.start_protecting_folder(
            root,
            pipeline.calls,
            pipeline.rules,
            self.transport,
            self.outputs,
            self.settings,
            *trigger_args,
        ).awaitTermination()

    def protect_versions(self) -> None:
        """Stream: mute each new or overwritten file in the --audio folder, in place if overwrite_original is set."""
        root = self._audio_folder().root
        pipeline = self._protection()
        versions.start_protecting_versions(
            root,
            pipeline.calls,
            pipeline.rules,
            self.outputs,
            self.settings,
            self.transport,
            self._watch(),
        ).awaitTermination()

    def analyze_versions(self) -> None:
        """Stream: analyze each new or overwritten file in the --transcripts folder, mute, and write to the outbox."""
        versions.start_analyzing_versions(
            self._transcript_folder().root,
            self.outputs,
            self.settings,
            self.recordings,
            self.transport,
            self._watch(),
        ).awaitTermination()

    def take_inventory(self) -> None:
        """Build an inventory of all files in the --audio and --transcripts folders."""
        roots = self._audio_folder().root, self._transcript_folder().root
        inventory.inventory_bucket_folders(*roots, self.outputs, self.settings)

    def index_tables(self) -> None:
        """Refresh the shared key indexes in the --indexes folder."""
        indexing.index_tables(self.tables)

    def backfill(self) -> None:
        """Transcribe and mute the recordings of all pending backfill requests, then write to the outbox."""
        protecting.backfill_end_to_end(
            self.tables.table("transcribe_requests"), self._protection()
        )

    def analyze(self) -> None:
        """Generate the requested analysis reports."""
        scorer = partial(
            score_sentiment, lexicon=self.tables.table("sentiment_lexicon")
        )
        requests = self.tables.table("analyze_requests")
        analyzing.analyze_on_demand(
            requests, self.transcripts, scorer, self.outputs, self.settings
        )

    def mute(self) -> None:
        """Apply mute requests to copies of the recordings, or in place if overwrite_original is set."""
        job = (
            muting.mute_recordings_in_place
            if self.settings.overwrite_original
            else muting.mute_recordings
        )
        job(
            self.tables.table("mute_requests"),
            self.recordings,
            self.outputs,
            self.settings,
        )

    def mute_long(self) -> None:
        """Write one muted copy per requested --audio file, of any length, applying all its accepted requests."""
        intervals = requested_intervals(
            validate_mute_requests(
                deduplicate_requests(self.tables.table("mute_requests"))
            )
        )
        long_recordings.mute_long_recordings(
            intervals, intervals, self._audio_folder(), self.outputs
        )

    def deliver(self) -> None:
        """Send the undelivered notifications in the output folder's outbox."""
        outbox = self.outputs.table("outbox").read()
        delivering.deliver_notifications(
            outbox, HttpTransport(self.settings), self.outputs
        )

    def _deliveries(self) -> DataFrame:
        return self.tables.stream("object_events", self.files_per_batch)

    def _protection(self) -> protecting.Protection:
        calls = self.tables.newest_calls
        rules = self.tables.rules()
        return protecting.Protection(
            self.recordings, calls, rules, self.outputs, self.settings, self.transport
        )

    def _watch(self) -> Watch:
        return Watch(self.every, self.files_per_batch or Watch.files_per_load)

    def _audio_folder(self) -> ObjectFolder:
        return _get_bucket_folder(self.recordings, "--audio")

    def _transcript_folder(self) -> ObjectFolder:
        return _get_bucket_folder(self.transcripts, "--transcripts")


def _get_bucket_folder(bucket: Bucket, option: str) -> ObjectFolder:
    if not isinstance(bucket, FolderBucket):
        raise ValueError(f"this job works on files; name their folder with {option}")
    return bucket.folder


JOBS: dict[str, Callable[[Deployment], None]] = {
    name: job
    for name, job in vars(Deployment).items()
    if inspect.isfunction(job) and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callveil", description="Find and mute personal data in call recordings."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs and queries").set_defaults(
        command=_list
    )

    query = subparsers.add_parser("query", help="run a query with the default settings")
    query.add_argument("name", choices=QUERIES, metavar="QUERY")
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    query.set_defaults(command=_run_query)

    run = subparsers.add_parser("run", help="run or resume a job")
    run.add_argument("name", choices=JOBS)
    run.add_argument("--tables", required=True, help="folder of the input tables")
    run.add_argument("--out", required=True, help="the job's output folder")
    run.add_argument(
        "--settings", type=Path, help="JSON file with fields of callveil.Settings"
    )
    run.add_argument("--audio", help="folder of recordings, in place of the table")
    run.add_argument(
        "--transcripts", help="folder of transcripts, in place of the table"
    )
    run.add_argument(
        "--muted-audio",
        help="folder for muted copies, in place of files/audio in the output folder",
    )
    run.add_argument(
        "--indexes",
        help="folder of key indexes that index_tables keeps, in place of the job's own",
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="about how many input files are handled at a time",
    )
    run.add_argument(
        "--send",
        action="store_true",
        help="post notifications at once, instead of by a later deliver",
    )
    run.set_defaults(command=_run)
    return parser


def _list(_: argparse.Namespace) -> None:
    for title, registry in (("Jobs", JOBS), ("Queries", QUERIES)):
        print(title)
        for name, function in registry.items():
            print(f"  {name:36}{inspect.getdoc(function).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](build_session(), options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _run(options: argparse.Namespace) -> None:
    settings = (
        Settings(**json.loads(options.settings.read_text()))
        if options.settings
        else Settings()
    )
    spark = build_session()
    outputs = Outputs(spark, options.out, options.muted_audio)
    tables = Warehouse(
        spark,
        options.tables,
        options.indexes or outputs.indexes,
        follow=not options.indexes,
    )

    def resolve_bucket(root: str | None, table_bucket: Bucket) -> Bucket:
        return (
            FolderBucket(ObjectFolder(qualify_path(spark, root)))
            if root
            else table_bucket
        )

    recordings = resolve_bucket(options.audio, tables.audio_bucket())
    transcripts = resolve_bucket(options.transcripts, tables.transcript_bucket())
    trigger_args = (options.every, options.files_per_batch)
    transport = HttpTransport(settings) if options.send else None
    JOBS[options.name](
        Deployment(
            tables, recordings, transcripts, outputs, settings, *trigger_args, transport
        )
    )
    print(f"Any intermediate tables of this run are in {get_scratch_dir(spark)}")
