"""Entry points that run each job and report with its default settings, given `(spark, data_dir)`.

`data_dir` is a `Warehouse` folder. Jobs that write output use a new folder under `spark.checkpoint.dir` and
return their result table. To choose settings and output folders, call `plans`, `streaming` and `reports` directly.
"""

from pyspark.sql import SparkSession

from callveil.settings import Settings
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse

# Enables webhook and chat notifications. The URLs are placeholders: queries write to outboxes but send nothing.
BOTH_CHANNELS_SETTINGS = Settings(
    webhook_url="https://webhook.invalid/", chat_url="https://chat.invalid/"
)

# Number of loads used to replay history into a state table.
CATCH_UP_LOADS = 3

# Maximum transcript text length accepted by the dry-run receiver.
RECEIVER_TEXT_LIMIT = 500


def prepare_indexed_job(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Warehouse, Outputs]:
    """Return the warehouse and a new output folder for a job that uses its own indexes for per-batch key lookups."""
    outputs = Outputs.fresh(spark, name)
    return Warehouse(spark, data_dir, outputs.indexes), outputs
