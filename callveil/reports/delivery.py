"""Notification delivery metrics and outage detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.functions.times import seconds_between
from callveil.operators.notifications import is_delivered
from callveil.scale.running import Ordering


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    columns = ("attempt_id", "attempted_at", "transcript_key", "channel")
    return attempts.select(*columns, is_delivered().alias("succeeded")).distinct()


def delivery_stats(attempts: DataFrame) -> DataFrame:
    """Aggregate delivery counts, latency and duplicate deliveries by channel and day of first attempt."""
    notifications = (
        _deduplicate_attempts(attempts)
        .groupBy("transcript_key", "channel")
        .agg(
            F.min(F.struct("attempted_at", "attempt_id", "succeeded")).alias("first"),
            F.min(F.when(F.col("succeeded"), F.col("attempted_at"))).alias(
                "delivered_at"
            ),
            F.count("*").alias("attempts"),
            F.count_if("succeeded").alias("successes"),
        )
    )
    wait_seconds = seconds_between(
        F.col("first.attempted_at"), F.col("delivered_at")
    ).cast("double")
    return notifications.groupBy(
        "channel", F.col("first.attempted_at").cast("date").alias("first_day")
    ).agg(
        F.count("*").alias("notifications"),
        F.sum("attempts").alias("attempts"),
        F.count("delivered_at").alias("delivered"),
        F.count_if("first.succeeded").alias("first_try"),
        (F.sum("successes") - F.count("delivered_at")).alias("duplicates"),
        F.avg(wait_seconds).alias("mean_wait_seconds"),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )


def delivery_outages(attempts: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find outages: runs of at least `min_failures` consecutive failed attempts on a channel.

    Failures are grouped by the next successful attempt, which identifies the outage and gives its recovery time.
    Channel cardinality is low, so that attempt is found with a segmented scan instead of a window per channel.
    """
    attempt = F.struct("attempted_at", "attempt_id")
    ordering = Ordering("channel", ["attempted_at", "attempt_id"])
    ordered_attempts = ordering.arrange(_deduplicate_attempts(attempts))
    failures = ordering.min_after(
        ordered_attempts, F.when(F.col("succeeded"), attempt), "recovery"
    ).filter("NOT succeeded")
    failure_runs = failures.groupBy("channel", "recovery").agg(
        F.min(attempt)["attempt_id"].alias("first_attempt_id"),
        F.min("attempted_at").alias("started_at"),
        F.max("attempted_at").alias("ended_at"),
        F.count("*").alias("failures"),
        F.count_distinct("transcript_key").alias("transcripts"),
    )
    outages = failure_runs.filter(F.col("failures") >= min_failures)
    return outages.withColumn("recovered_at", F.col("recovery.attempted_at")).drop(
        "recovery"
    )
