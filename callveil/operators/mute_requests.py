"""Validate mute requests and merge them into the intervals to mute. No audio is read here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.arrays import evaluate_once
from callveil.functions.keys import escapes_root
from callveil.functions.times import valid_intervals
from callveil.scale.repeats import drop_repeats
from callveil.scale.running import Ordering


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`. Supports batch and streaming DataFrames."""
    return drop_repeats(requests, "request_id")


def validate_mute_requests(requests: DataFrame) -> DataFrame:
    """Replace `mute_time_stamps` with `intervals` in milliseconds and an `error_code` (null if valid).

    One invalid interval rejects the whole request, because a partially muted copy could be mistaken for a safe one.
    """
    key = F.col("audio_key")
    requested_count = F.zeroifnull(F.array_size("mute_time_stamps"))
    error_code = (
        F.when(key.isNull() | (key == ""), v.NO_KEY)
        .when(requested_count == 0, v.NO_INTERVALS)
        .when(escapes_root(key), v.BAD_KEY)
        .when(F.size("intervals") < requested_count, v.BAD_INTERVAL)
    )
    parsed = requests.select(
        "*",
        evaluate_once(valid_intervals(F.col("mute_time_stamps"))).alias("intervals"),
    )
    return parsed.withColumn("error_code", error_code).drop("mute_time_stamps")


def filter_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.isnull("error_code")).drop("error_code")


def validation_responses(validated: DataFrame) -> DataFrame:
    """Build the validation response for each request, returned before any audio is processed."""
    code = F.col("error_code")
    message = F.when(code == v.NO_KEY, v.NO_KEY_MESSAGE).when(
        code == v.NO_INTERVALS, v.NO_INTERVALS_MESSAGE
    )
    http_status = F.when(code.isNull(), 200).otherwise(400)
    return validated.select(
        "request_id", code, http_status.alias("http_status"), message.alias("message")
    )


def requested_intervals(validated: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per interval: `audio_key`, `request_id`, `start_ms` and `end_ms`."""
    return filter_accepted_requests(validated).select(
        "audio_key", "request_id", F.inline("intervals").alias("start_ms", "end_ms")
    )


def assign_interval_groups(intervals: DataFrame) -> DataFrame:
    """Add `stretch_pos`, a zero-based, time-ordered group index shared by a key's overlapping or touching intervals.

    An interval starts a new group if it begins after all earlier ones have ended. Neither gap detection nor
    numbering collects a key's intervals into one task. Extra columns act as tie-breakers to distribute equal intervals.
    """
    tie_breakers = [
        name for name in intervals.columns if name not in ("audio_key", "start_ms")
    ]
    ordering = Ordering("audio_key", ["start_ms", *tie_breakers])
    with_max_end = ordering.max_before(
        ordering.arrange(intervals.distinct()), F.col("end_ms"), "reach"
    )
    gap_flag = F.when(F.col("start_ms") > F.col("reach"), 1).otherwise(0)
    with_gap_count = ordering.sum_before(with_max_end, gap_flag, "gaps")
    return with_gap_count.select(
        *intervals.columns, (F.col("gaps") + gap_flag).cast("int").alias("stretch_pos")
    )


def merge_overlapping_intervals(intervals: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each key's closed intervals into disjoint intervals, computing any extra aggregates for each."""
    bounds = F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    return (
        assign_interval_groups(intervals)
        .groupBy("audio_key", "stretch_pos")
        .agg(*bounds, *aggregates)
    )


def merge_mute_intervals(validated: DataFrame) -> DataFrame:
    """Return the merged intervals to mute in each recording, with the distinct request count per interval."""
    return merge_overlapping_intervals(
        requested_intervals(validated), F.count_distinct("request_id").alias("requests")
    )
