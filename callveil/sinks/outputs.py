"""The layout of a job's output directory."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from callveil.objects import ObjectFolder
from callveil.session import new_checkpoint_path, qualify_path
from callveil.sinks.partitions import PartitionSpec
from callveil.sinks.tables import KeyedTable, Table


class Outputs:
    """The output locations of one job: `tables/<name>`, `files/<name>`, `indexes` and a streaming `checkpoint`.

    Rerun a job with the same directory to resume it. Each job needs its own directory. Muted copies go to
    `files/audio`, or to `audio_root`, which may be the directory of the original recordings.
    """

    def __init__(self, spark: SparkSession, root: str, audio_root: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.muted_audio = (
            ObjectFolder(qualify_path(spark, audio_root))
            if audio_root
            else self.files("audio")
        )

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Outputs":
        """Create an instance rooted at a unique path under the shared checkpoint directory."""
        return cls(spark, new_checkpoint_path(spark, name))

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a streaming query's progress and state."""
        return f"{self.root}/checkpoint"

    @property
    def indexes(self) -> str:
        """The directory for this job's key indexes on the input tables."""
        return f"{self.root}/indexes"

    @property
    def audit_log(self) -> Table:
        """The `audit_log` table, partitioned by `stage` and by the `day` of `logged_at`."""
        partition_cols = {
            "stage": F.col("stage"),
            "day": F.col("logged_at").cast("date"),
        }
        return self.table("audit_log").partitioned(PartitionSpec(partition_cols))

    def table(self, name: str, file_format: str = "parquet") -> Table:
        """Return a table that supports appends and full refreshes."""
        return Table(self.spark, f"{self.root}/tables/{name}", file_format)

    def keyed_table(self, name: str, *key_cols: str) -> KeyedTable:
        """Return a table with one current row per key."""
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", key_cols)

    def files(self, name: str) -> ObjectFolder:
        """Return a directory of files named by key."""
        return ObjectFolder(f"{self.root}/files/{name}")
