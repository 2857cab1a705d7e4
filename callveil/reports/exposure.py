"""PII exposure reports by folder, day and call."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from callveil.functions.arrays import merge_ranges, evaluate_once, array_sum
from callveil.functions.documents import extract_detections
from callveil.functions.keys import to_audio_key, copy_key_of, get_folder
from callveil.functions.times import to_millis, valid_intervals
from callveil.operators.analysis import is_analyzed, is_pii
from callveil.operators.transcripts import read_tagged_transcripts
from callveil.scale.joins import flag_matches
from callveil.scale.running import top_n_per_group
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import CLEAN

BASELINE_DAYS = 7
MIN_FILES_FOR_SPIKE = 3
SPIKE_RATIO = (3, 2)


def _group_by_folder_and_day(reports: DataFrame) -> GroupedData:
    folder = get_folder(F.col("audio_key")).alias("folder")
    return reports.groupBy(
        folder, F.col("modified_at").cast("date").alias("report_day")
    )


def pii_exposure_rollup(reports: DataFrame) -> DataFrame:
    """Roll up report counts per folder and day, per folder, and overall."""
    counts = {
        "transcripts": F.count("*"),
        "with_pii": F.count_if(is_pii()),
        "clean": F.count_if(F.col("status") == CLEAN),
        "errors": F.count_if(~is_analyzed()),
        "detections": F.sum(F.array_size("pii_detections")),
    }
    daily = _group_by_folder_and_day(reports).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    # A rollup of empty input has no grand total, so add an all-null row and filter it out of the finer grains.
    with_placeholder = daily.unionByName(
        reports.sparkSession.range(1, numPartitions=1).select(),
        allowMissingColumns=True,
    )
    grain = F.when(F.grouping("folder") == 1, "total").when(
        F.grouping("report_day") == 1, "folder"
    )
    rollup = with_placeholder.rollup("folder", "report_day").agg(
        grain.otherwise("folder_day").alias("grain"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts),
    )
    pii_rate = F.try_divide("with_pii", F.col("with_pii") + F.col("clean"))
    without_placeholder = rollup.filter(
        F.isnotnull("folder") | (F.col("grain") == "total")
    )
    return without_placeholder.select(
        "grain", "folder", "report_day", *counts, pii_rate.alias("pii_rate")
    )


def pii_rate_spikes(reports: DataFrame) -> DataFrame:
    """Compare each folder's daily PII rate with its pooled rate over the preceding week.

    A spike is a day with at least three calls and a rate of at least 1.5 times the baseline. Rates are compared by
    cross-multiplying the counts, so rounding cannot exclude a rate exactly at the threshold.
    """
    daily = _group_by_folder_and_day(reports.filter(is_analyzed())).agg(
        F.count("*").alias("analyzed"), F.count_if(is_pii()).alias("found")
    )
    baseline_window = (
        Window.partitionBy("folder")
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily.withColumns(
        {
            "analyzed_before": F.sum("analyzed").over(baseline_window),
            "before": F.sum("found").over(baseline_window),
        }
    )
    numerator, denominator = SPIKE_RATIO
    pii_count = F.col("found").cast("decimal(19,0)")
    baseline_count = F.col("before").cast("decimal(19,0)")
    meets_threshold = (
        denominator * F.col("analyzed_before") * pii_count
        >= numerator * F.col("analyzed") * baseline_count
    )
    is_spike = (
        (F.col("analyzed") >= MIN_FILES_FOR_SPIKE)
        & (pii_count > 0)
        & baseline_count.isNotNull()
        & meets_threshold
    )
    return with_baseline.select(
        "folder",
        "report_day",
        "analyzed",
        (F.col("found") / F.col("analyzed")).alias("pii_rate"),
        (F.col("before") / F.col("analyzed_before")).alias("baseline_rate"),
        is_spike.alias("spike"),
    )


def top_exposed_recordings(
    files: DataFrame, top_n: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top calls per folder by total PII duration. Overlapping intervals are counted once."""
    intervals = merge_ranges(
        valid_intervals(extract_detections(F.col("items"), settings.redaction_tag))
    )
    pii_ms = array_sum(
        F.transform(intervals, lambda interval: interval["last"] - interval["first"])
    )
    exposed = (
        read_tagged_transcripts(files, settings.redaction_tag)
        .select("transcript_key", evaluate_once(pii_ms).alias("pii_ms"))
        .filter(F.col("pii_ms") > 0)
        .withColumn("audio_key", to_audio_key(F.col("transcript_key"), settings))
        .withColumn("folder", get_folder(F.col("audio_key")))
    )
    ranked = top_n_per_group(
        exposed, "folder", [F.desc("pii_ms"), F.asc("transcript_key")], top_n
    )
    return ranked.select("folder", "place", "transcript_key", "audio_key", "pii_ms")


def card_data_disclosures(
    files: DataFrame,
    recordings: DataFrame,
    within_ms: int = 30_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find calls with a CVV or PIN within `within_ms` of a card number, and flag whether their audio is stored.

    Nearby card numbers are counted with a range window over each call's detections, which avoids a self-join.
    """

    def has_entity_type(*entity_types: str) -> Column:
        return F.exists(
            "redactions.type", lambda entity_type: entity_type.isin(*entity_types)
        ).eqNullSafe(True)

    detections = (
        read_tagged_transcripts(files, settings.redaction_tag)
        .select(
            "transcript_key",
            F.inline(extract_detections(F.col("items"), settings.redaction_tag)),
        )
        .select(
            "transcript_key",
            to_millis(F.col("start_time")).alias("start_ms"),
            has_entity_type("CREDIT_DEBIT_NUMBER").cast("int").alias("cards"),
            has_entity_type("CREDIT_DEBIT_CVV", "PIN").alias("is_code"),
            has_entity_type("CREDIT_DEBIT_EXPIRY").alias("is_expiry"),
        )
        .filter(
            F.isnotnull("start_ms")
            & ((F.col("cards") > 0) | F.col("is_code") | F.col("is_expiry"))
        )
    )
    proximity_window = (
        Window.partitionBy("transcript_key")
        .orderBy("start_ms")
        .rangeBetween(-within_ms, within_ms)
    )
    is_code_near_card = F.col("is_code") & (
        F.sum("cards").over(proximity_window) > F.col("cards")
    )
    calls = (
        detections.withColumn("secret_ms", F.when(is_code_near_card, F.col("start_ms")))
        .groupBy("transcript_key")
        .agg(
            to_audio_key(F.col("transcript_key"), settings).alias("audio_key"),
            F.count("secret_ms").cast("int").alias("secrets"),
            F.min("secret_ms").alias("first_secret_ms"),
            F.bool_or("is_expiry").alias("has_expiry"),
        )
        .filter(F.col("secrets") > 0)
    )
    stored_keys = recordings.select("audio_key")
    key = F.col("audio_key")
    return flag_matches(
        flag_matches(calls, key, stored_keys, "original_stored"),
        copy_key_of(key),
        stored_keys,
        "has_copy",
    )
