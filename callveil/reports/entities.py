"""PII entity type reports: frequency, co-occurrence, detection confidence, cue phrases and sentiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import bind, evaluate_once, sorted_distinct, array_sum
from callveil.functions.documents import (
    get_item_content,
    extract_detections,
    is_tag_item,
    parse_item,
    to_number,
)
from callveil.functions.times import interval_duration_ms, to_millis
from callveil.operators.sentiment import score_sentiment
from callveil.operators.transcripts import (
    filter_with_text,
    extract_mentions,
    read_tagged_transcripts,
    read_transcripts,
    redactions_by_type,
)
from callveil.scale.running import top_n_per_group
from callveil.session import materialize
from callveil.vocabulary import TAG

LOW_CONFIDENCE = 0.8
THRESHOLD_PERCENTS = (50, 60, 70, 80, 90, 95, 99)


def _distinct_entity_types(items: Column, tag: str) -> Column:
    """Return the distinct entity types of a transcript's redactions in ascending order."""
    return sorted_distinct(
        F.flatten(F.array_compact(extract_detections(items, tag)["redactions"]))["type"]
    )


def entity_type_summary(files: DataFrame, tag: str = TAG) -> DataFrame:
    """Summarize redaction counts, total duration and speech service confidence per entity type."""
    per_file = redactions_by_type(files, tag).withColumn(
        "confidences", F.array_compact("redactions.confidence")
    )
    confidence_sum = F.aggregate(
        "confidences", F.lit(0.0), lambda acc, confidence: acc + confidence
    )
    low_confidences = F.filter(
        "confidences", lambda confidence: confidence < LOW_CONFIDENCE
    )
    return per_file.groupBy("entity_type").agg(
        F.sum(F.size("redactions")).alias("redactions"),
        F.count("*").alias("transcripts"),
        F.sum("total_ms").alias("total_ms"),
        F.try_divide(F.sum(confidence_sum), F.sum(F.size("confidences"))).alias(
            "mean_confidence"
        ),
        F.min(F.array_min("confidences")).alias("min_confidence"),
        F.sum(F.size(low_confidences)).alias("low_confidence"),
    )


def entity_cooccurrence(files: DataFrame, tag: str = TAG) -> DataFrame:
    """Compute file counts and lift for each pair of entity types that co-occur in a call.

    Files are pre-aggregated by their set of types, so pairs are generated from a few distinct sets instead of per file.
    """
    file_types = read_tagged_transcripts(files, tag).select(
        evaluate_once(_distinct_entity_types(F.col("items"), tag)).alias("types")
    )
    set_counts = materialize(
        file_types.filter(F.size("types") > 0).groupBy("types").count()
    )
    exploded = set_counts.select("*", F.posexplode("types").alias("place", "type_a"))
    later_types = F.explode(
        F.slice("types", F.col("place") + 2, F.size("types"))
    ).alias("type_b")
    pair_counts = (
        exploded.select("*", later_types)
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("files_both"))
    )
    type_counts = exploded.groupBy("type_a").sum("count")
    files_with_types = set_counts.agg(F.sum("count").cast("double")).scalar()
    lift = (
        F.col("files_both")
        * files_with_types
        / (F.col("files_a").cast("double") * F.col("files_b"))
    )
    return (
        pair_counts.join(type_counts.toDF("type_a", "files_a"), "type_a")
        .join(type_counts.toDF("type_b", "files_b"), "type_b")
        .select(
            "type_a", "type_b", "files_both", "files_a", "files_b", lift.alias("lift")
        )
    )


def confidence_threshold_sweep(
    files: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS, tag: str = TAG
) -> DataFrame:
    """Measure the PII left audible if detections below each confidence threshold were not muted.

    All thresholds are evaluated in one aggregation. Each detection uses its highest confidence score, and
    detections without a score are always kept.
    """
    detections = F.transform(
        extract_detections(F.col("items"), tag),
        lambda detection: F.struct(
            F.array_max(
                F.transform(detection["redactions"]["confidence"], to_number)
            ).alias("confidence"),
            interval_duration_ms(
                to_millis(detection["start_time"]), to_millis(detection["end_time"])
            ).alias("length"),
        ),
    )

    def evaluate_threshold(percent: int) -> Column:
        dropped = F.filter(
            "detections", lambda detection: detection["confidence"] < percent / 100
        )
        dropped_count = F.size(dropped)
        kept_count = F.size("detections") - F.size(dropped)
        return F.struct(
            F.lit(percent).alias("threshold_percent"),
            F.zeroifnull(F.sum(kept_count)).alias("kept"),
            F.zeroifnull(F.sum(dropped_count)).alias("dropped"),
            F.zeroifnull(F.sum(array_sum(dropped["length"]))).alias("dropped_ms"),
            F.count_if(dropped_count > 0).alias("files_affected"),
            F.count_if((dropped_count > 0) & (kept_count == 0)).alias("files_missed"),
        )

    per_file = read_tagged_transcripts(files, tag).select(
        evaluate_once(detections).alias("detections")
    )
    return per_file.agg(
        F.array(*map(evaluate_threshold, percents)).alias("sweep")
    ).select(F.inline("sweep"))


def pii_cue_phrases(files: DataFrame, top_n: int = 10, tag: str = TAG) -> DataFrame:
    """Return the most frequent bigrams immediately preceding each entity type, as candidates for new rules."""

    def get_unredacted_word(index: Column) -> Column:
        parsed = parse_item(F.get("items", index))
        return bind(
            parsed,
            lambda item: F.when(
                ~is_tag_item(item, tag), F.lower(get_item_content(item))
            ),
        )

    def extract_cue(mention: Column) -> Column:
        start_pos = mention["first_item_pos"]
        cue = F.concat(
            get_unredacted_word(start_pos - 2),
            F.lit(" "),
            get_unredacted_word(start_pos - 1),
        )
        return F.struct(mention["entity_type"].alias("entity_type"), cue.alias("cue"))

    cues = read_tagged_transcripts(files, tag).select(
        F.inline(F.transform(extract_mentions(F.col("items"), tag), extract_cue))
    )
    cue_counts = (
        cues.filter(F.isnotnull("cue"))
        .groupBy("entity_type", "cue")
        .agg(F.count("*").alias("mentions"))
    )
    ranked = top_n_per_group(
        cue_counts, "entity_type", [F.desc("mentions"), F.asc("cue")], top_n
    )
    return ranked.select("entity_type", "place", "cue", "mentions")


def sentiment_by_entity_type(
    files: DataFrame, lexicon: DataFrame, tag: str = TAG
) -> DataFrame:
    """Aggregate call sentiment by entity type. Calls with no entity types are grouped under `NONE`."""
    texts = filter_with_text(read_transcripts(files)).select(
        "transcript_key",
        "transcript_text",
        _distinct_entity_types(F.col("items"), tag).alias("types"),
    )
    types = F.when(F.size("types") > 0, F.col("types")).otherwise(
        F.array(F.lit("NONE"))
    )
    scored = score_sentiment(texts, lexicon).select(
        "*", F.explode(types).alias("entity_type")
    )
    sentiment_labels = ("positive", "negative", "neutral", "mixed")
    return scored.groupBy("entity_type").agg(
        F.count("*").alias("transcripts"),
        *(
            F.count_if(F.col("sentiment") == label.upper()).alias(label)
            for label in sentiment_labels
        ),
        F.avg("score_positive").alias("mean_positive"),
        F.avg("score_negative").alias("mean_negative"),
    )
