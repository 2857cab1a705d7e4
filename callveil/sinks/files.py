"""File sink that writes one named file per row from the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.objects import ObjectFolder, InvalidKeyError
from callveil.scale.tasks import repartition_across_cluster, add_computed_columns
from callveil.sinks.outputs import Outputs
from callveil.sinks.tables import KeyedTable, Table


def write_objects(
    df: DataFrame,
    folder: ObjectFolder,
    key_col: str,
    content_col: str,
    outputs: Outputs,
    load_id: int | None = None,
) -> None:
    """Write each row's `content_col` (string or binary) to a file named by its unique `key_col`.

    Keys that the file system rejects are skipped and recorded with a `reason` in the `file_quarantine` table.
    Each file is written atomically, so task retries and reruns are idempotent.
    """

    def write_object(key: str, data: bytes) -> dict:
        try:
            folder.write(key, data)
        except InvalidKeyError as error:
            return {"reason": str(error)}
        return {}

    files = df.select(
        F.col(key_col).alias("key"), F.col(content_col).cast("binary").alias("content")
    )
    results = add_computed_columns(
        files, write_object, ["key", "content"], "reason string", drop=["content"]
    )
    rejected = results.filter(F.isnotnull("reason")).withColumn(
        "folder", F.lit(folder.root)
    )
    outputs.table("file_quarantine").hashed_by("key").append_new(
        rejected, rejected.columns, load_id
    )


def write_transcripts(
    documents: DataFrame, outputs: Outputs, load_id: int | None = None
) -> None:
    """Export each transcript document to `files/transcripts`, as a JSON file named by its `transcript_key`."""
    write_objects(
        documents,
        outputs.files("transcripts"),
        "transcript_key",
        "body",
        outputs,
        load_id,
    )


def withdraw_files(
    manifest: KeyedTable, keys: DataFrame, folder: ObjectFolder, withdrawals: Table
) -> None:
    """Delete `keys` from the `manifest` table, and record those whose files still exist in `withdrawals`."""
    (key_col,) = manifest.key
    manifest.upsert(manifest.read(among=keys), removed=F.lit(True))
    checked = add_computed_columns(
        repartition_across_cluster(keys, key_col),
        lambda key: {"remains": folder.exists(key)},
        [key_col],
        "remains boolean",
    )
    withdrawals.refresh(
        checked.filter("remains").select(key_col, F.lit(folder.root).alias("folder"))
    )
