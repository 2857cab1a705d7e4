"""Low-cost approximate metrics based on sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.functions.keys import to_audio_key, get_folder
from callveil.functions.sampling import is_sampled
from callveil.functions.times import interval_duration_ms
from callveil.operators.events import RECORD_KEY, is_upload
from callveil.operators.transcripts import flag_pii, read_texts, filter_transcript_files
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import UNKNOWN_TYPE

# 2^14 HyperLogLog buckets give a standard error of 0.8%; the quantile sketch has a rank error of 0.1%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimate_distinct_uploads(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count uploads per day and estimate distinct keys for that day and the trailing week.

    One HyperLogLog sketch is built per day, and weekly estimates are unions of the daily sketches.
    """
    day = F.col("received_at").cast("date").alias("day")
    uploads = (
        records.filter(is_upload(settings))
        .select(*RECORD_KEY, day, "object_key")
        .distinct()
    )
    daily = uploads.groupBy("day").agg(
        F.count("*").alias("uploads"),
        F.hll_sketch_agg("object_key", SKETCH_BITS).alias("keys"),
    )
    trailing_weeks = daily.select(
        "*", F.explode(F.sequence("day", F.date_add("day", 6))).alias("upload_day")
    )
    is_same_day = F.col("day") == F.col("upload_day")
    estimates = trailing_weeks.groupBy("upload_day").agg(
        F.max(F.when(is_same_day, F.col("uploads"))).alias("uploads"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("keys"))).alias("keys_day"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys_week"),
    )
    return estimates.filter(F.isnotnull("uploads"))


def detection_length_quantiles(detections: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of detection durations per entity type."""
    durations = detections.select(
        F.coalesce("entity_type", F.lit(UNKNOWN_TYPE)).alias("entity_type"),
        interval_duration_ms(F.col("start_ms"), F.col("end_ms")).alias("length"),
    ).filter(F.isnotnull("length"))
    quantiles = F.percentile_approx(
        "length", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return durations.groupBy("entity_type").agg(
        F.count("*").alias("lengths"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("length").alias("max_ms"),
    )


def heavy_hitter_recordings(spoken_words: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the keys that account for at least `1 / one_in_n` of all recognizer rows.

    A call's rows are co-located, so partial aggregation reduces the shuffle to about one row per call. This is
    cheaper than a frequent-items sketch and gives exact counts.
    """
    counts = spoken_words.groupBy("audio_key").agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", spoken_words.agg(F.count("*")).scalar()
    )
    return with_total.filter(F.col("estimated_rows") * one_in_n >= F.col("total_rows"))


def sampled_pii_rate(
    files: DataFrame, percent: float = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the fraction of calls with PII per folder from a deterministic sample. Only sampled files are parsed."""
    key = F.col("transcript_key")
    flagged_files = filter_transcript_files(files, settings).withColumn(
        "chosen", is_sampled(key, percent, settings.sample_seed)
    )
    sample = flagged_files.withColumn("body", F.when(F.col("chosen"), F.col("body")))
    texts = flag_pii(read_texts(sample), settings.redaction_tag)
    return texts.groupBy(get_folder(to_audio_key(key, settings)).alias("folder")).agg(
        F.count("*").alias("files"),
        F.count_if("chosen").alias("sampled"),
        F.try_divide(F.count_if("contains_pii"), F.count_if("chosen")).alias(
            "estimated_pii_rate"
        ),
    )
