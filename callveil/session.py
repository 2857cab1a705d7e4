"""Spark session helpers and the shared checkpoint directory for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One row can be a whole recording, so scan batches are kept far below the default of 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every stream runs in a cloned session. With isolation, each clone would recompile its code and start new workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # One micro-batch of a flow uses more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The plan description is regenerated after each stage, which is slow for long rule expressions.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Every job also accepts a caller-provided session."""
    builder = SparkSession.builder.appName("callveil").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callveil-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's `materialize_as_table` directory. It can hold input text, so delete it after exit."""
    return f"{get_checkpoint_dir(spark)}/scratch-{spark.sparkContext.applicationId}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` as a compressed Parquet table, which unlike `materialize` allows column pruning.

    The table has accurate size statistics, and its upstream shuffle files are released as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{get_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"
    with conf_defaults(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def conf_defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the options in `conf` that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the core count, raised to the shuffle partition count if that is set or dynamic allocation is on."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if dynamic_allocation or spark.conf.get(PARTITIONS_SETTING, None):
        return max(cores, int(spark.conf.get(PARTITIONS_SETTING)))
    return cores


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent writes concurrently, since running small ones sequentially underutilizes the cluster.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that Spark and Python tasks resolve it to the same location."""
    if urlsplit(path).scheme:
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if urlsplit(default_fs).scheme in ("", "file"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI on a cluster, not {path!r}")
    return default_fs.rstrip("/") + path.rstrip("/")
