"""Read input tables stored at `<folder>/<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callveil import schemas
from callveil.objects import ObjectFolder
from callveil.operators.calls import gather_indexed_calls, aggregate_latest_calls
from callveil.rules import Rule, load_rules
from callveil.scale.tasks import repartition_if_few_splits
from callveil.session import qualify_path
from callveil.sources.buckets import Bucket, IndexedBucket, TableBucket
from callveil.sources.key_index import KeyIndex

# `KeyIndex` arguments for each table that is looked up by key.
INDEXED_TABLES = {
    "recordings": {"key": "audio_key"},
    "transcript_files": {"key": "transcript_key"},
    "spoken_words": {"key": "audio_key", "runs": ["job_id"], "latest": ["emitted_at"]},
}


@dataclass(frozen=True)
class Warehouse:
    """Reads the tables declared in `schemas.TABLES`.

    If an `indexes` folder is set, key lookups use a `KeyIndex`, except on single-file tables. Lookups refresh the
    indexes automatically; disable `follow` if another job refreshes them.
    """

    spark: SparkSession
    folder: str
    indexes: str | None = None
    follow: bool = True

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for CPU-bound processing, repartitioning it if it has too few splits to use all cores."""
        df = self.table(name)
        return repartition_if_few_splits(df, like=df)

    def transcript_files(self) -> DataFrame:
        """Read the transcript files, partitioned for parallel parsing."""
        return self.spread("transcript_files")

    def deliveries(self) -> DataFrame:
        """Read the storage notifications, partitioned for parallel parsing."""
        return self.spread("object_events")

    def stream(
        self, name: str, files_per_batch: int | None = None, spread: bool = False
    ) -> DataFrame:
        """Read a table as a file stream. The braces make the path a glob, which also matches a single file."""
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        reader = self.spark.readStream.schema(schemas.TABLES[name]).options(
            **rate_limit_options
        )
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return repartition_if_few_splits(df, like=self.table(name)) if spread else df

    def rules(self) -> tuple[Rule, ...]:
        """Load the PII detection rules."""
        return load_rules(self.table("pii_rules"))

    def index(self, name: str) -> KeyIndex:
        """Return the index for one of the `INDEXED_TABLES`."""
        if not self.indexes:
            raise ValueError("name a folder for the indexes")
        table_path = f"{self.folder}/{name}.parquet"
        options = {"folder": f"{self.indexes}/{name}", "follow": self.follow}
        return KeyIndex(
            self.spark,
            table_path,
            schemas.TABLES[name],
            **INDEXED_TABLES[name],
            **options,
        )

    def audio_bucket(self) -> Bucket:
        """Return a bucket for looking up recordings by key."""
        if self._is_indexed("recordings"):
            return IndexedBucket(self.index("recordings"), "content")
        return TableBucket(lambda: self.table("recordings"), "audio_key", "content")

    def transcript_bucket(self) -> Bucket:
        """Return a bucket for looking up transcript files by key."""
        if self._is_indexed("transcript_files"):
            return IndexedBucket(self.index("transcript_files"), "body")
        return TableBucket(
            lambda: self.table("transcript_files"),
            "transcript_key",
            "body",
            slow_to_process=True,
        )

    def newest_calls(self, keys: DataFrame) -> DataFrame:
        """Return the latest call for each `audio_key` in `keys`, which must be materialized."""
        if self._is_indexed("spoken_words"):
            return gather_indexed_calls(self.index("spoken_words"), keys)
        return aggregate_latest_calls(self.table("spoken_words"), keys)

    def _is_indexed(self, name: str) -> bool:
        return bool(self.indexes) and not ObjectFolder(
            qualify_path(self.spark, self.folder)
        ).exists(f"{name}.parquet")
