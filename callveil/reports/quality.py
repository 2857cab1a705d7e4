"""Quality metrics for speech recognizers and PII detection rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callveil.functions.arrays import closed_range, evaluate_once
from callveil.functions.documents import extract_detections
from callveil.functions.edit_distance import edit_distance
from callveil.functions.spans import find_spans, labelled_spans
from callveil.functions.times import interval_duration_ms, valid_intervals
from callveil.operators.calls import CALL_KEY, aggregate_latest_calls, is_word
from callveil.operators.redaction import hidden_items
from callveil.operators.transcripts import (
    key_by_recording,
    flag_pii,
    filter_with_text,
    read_texts,
    read_transcripts,
)
from callveil.rules import Rule
from callveil.scale.running import Ordering
from callveil.scale.tasks import add_computed_columns
from callveil.settings import DEFAULTS, Settings

LOW_CONFIDENCE_THRESHOLD = 0.5


def recognizer_quality(spoken_words: DataFrame) -> DataFrame:
    """Count blank, untimed and low-confidence words and compute the median confidence per key, across all its jobs.

    Spark's `median` would buffer all of a key's confidences in one task. Instead, the exact median is computed
    from running sums over a histogram of the values.
    """
    has_word = is_word(F.col("content"))
    confidence = F.col("confidence")
    distinct_rows = spoken_words.select(
        *CALL_KEY,
        "pos",
        has_word.alias("is_word"),
        (
            has_word & interval_duration_ms(F.col("start_ms"), F.col("end_ms")).isNull()
        ).alias("is_untimed"),
        F.when(has_word & ~F.isnan(confidence), confidence).alias("confidence"),
    ).distinct()
    counts = {
        "word_count": F.count_if("is_word"),
        "blank_rows": F.count_if(~F.col("is_word")),
        "untimed": F.count_if("is_untimed"),
        "unsure": F.count_if(confidence < LOW_CONFIDENCE_THRESHOLD),
    }
    histogram = distinct_rows.groupBy("audio_key", "confidence").agg(
        F.count(confidence).alias("scored"),
        *(count.alias(name) for name, count in counts.items()),
    )
    ordering = Ordering("audio_key", ["confidence"])
    with_median_flag = ordering.mark_middle(
        ordering.arrange(histogram), F.col("scored"), "is_middle"
    )
    totals = with_median_flag.groupBy("audio_key").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.avg(F.when(F.col("is_middle"), confidence)).alias("median_confidence"),
    )
    return (
        spoken_words.groupBy("audio_key")
        .agg(F.count_distinct("job_id").alias("jobs"))
        .join(totals, "audio_key")
    )


def word_error_rate(
    spoken_words: DataFrame, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the word error rate of each key's latest call against its stored transcript, skipping redacted ones."""

    def tokenize(text_col: str) -> Column:
        return F.transform(
            F.regexp_extract_all(text_col, F.lit(r"[\p{L}\p{Nd}]+"), 0),
            lambda token: F.lower(token),
        )

    transcripts = flag_pii(
        read_texts(key_by_recording(files, settings)), settings.redaction_tag
    ).filter(~F.col("contains_pii"))
    texts = aggregate_latest_calls(spoken_words).join(
        transcripts.select("audio_key", "transcript_text"), "audio_key"
    )
    tokenized = texts.select(
        "audio_key",
        tokenize("transcript_text").alias("service"),
        tokenize("text").alias("recognizer"),
    )
    token_cols = ["service", "recognizer"]
    with_counts = tokenized.withColumns(
        {f"{name}_tokens": F.size(name) for name in token_cols}
    )
    with_edits = add_computed_columns(
        with_counts,
        lambda *token_lists: {"edits": edit_distance(*token_lists)},
        token_cols,
        "edits int",
        drop=token_cols,
    )
    return with_edits.withColumn(
        "word_error_rate", F.try_divide("edits", "service_tokens")
    )


def compare_detectors(
    spoken_words: DataFrame,
    rules: Sequence[Rule],
    files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count speech service tags and rule tags per key, and how many overlap no tag from the other detector.

    Uses a sweep line with a start and an end event per tag. At its end event, a tag has an overlap if a tag from the
    other detector has already started and ends after this tag's start. A running maximum checks this without a range join.
    """
    transcripts = filter_with_text(read_transcripts(key_by_recording(files, settings)))
    service_intervals = valid_intervals(
        extract_detections(F.col("items"), settings.redaction_tag)
    )
    service_tags = transcripts.select("audio_key", service_intervals.alias("service"))
    timed_items = F.filter(
        "hidden_items", lambda item: item["start_ms"] <= item["end_ms"]
    )
    rule_tags = hidden_items(aggregate_latest_calls(spoken_words), rules).select(
        "audio_key",
        F.transform(
            timed_items, lambda item: closed_range(item["start_ms"], item["end_ms"])
        ).alias("rule"),
    )

    def build_events(detector: str, is_start: bool) -> Column:
        return F.transform(
            detector,
            lambda tag: closed_range(
                tag["first"],
                tag["last"],
                F.lit(detector).alias("side"),
                F.lit(is_start).alias("opens"),
            ),
        )

    all_events = F.concat(
        *(
            build_events(detector, is_start)
            for detector in ("service", "rule")
            for is_start in (True, False)
        )
    )
    events = service_tags.join(rule_tags, "audio_key").select(
        "audio_key", F.inline_outer(all_events)
    )
    is_start = F.col("opens")
    is_service = F.col("side") == "service"
    event_time = F.when(is_start, F.col("first")).otherwise(F.col("last"))
    running_window = (
        Window.partitionBy("audio_key")
        .orderBy("time", "opens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_max_end(detector_filter: Column) -> Column:
        return F.max(F.when(is_start & detector_filter, F.col("last"))).over(
            running_window
        )

    other_max_end = F.when(is_service, running_max_end(~is_service)).otherwise(
        running_max_end(is_service)
    )
    is_unmatched = ~is_start & ~F.coalesce(other_max_end > F.col("first"), F.lit(False))
    return (
        events.withColumn("time", event_time)
        .withColumn("alone", is_unmatched)
        .groupBy("audio_key")
        .agg(
            F.count_if(is_start & is_service).cast("int").alias("service_tags"),
            F.count_if(is_start & ~is_service).cast("int").alias("rule_tags"),
            F.count_if(F.col("alone") & is_service).cast("int").alias("service_only"),
            F.count_if(F.col("alone") & ~is_service).cast("int").alias("rule_only"),
        )
    )


def evaluate_rules(reviews: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute precision and recall per entity type against human-labelled spans. Only exact matches count as hits."""
    predicted_spans = F.transform(
        find_spans(F.col("excerpt"), rules), lambda span: span.dropFields("value")
    )
    spans = reviews.filter(F.isnotnull("excerpt") & F.isnotnull("pii_spans")).select(
        evaluate_once(F.array_distinct(predicted_spans)).alias("predicted"),
        labelled_spans(F.col("pii_spans")).alias("labelled"),
    )
    span_cols = {"predicted": F.col("predicted"), "labelled": F.col("labelled")}
    span_cols["hits"] = F.array_intersect(*span_cols.values())
    types_by_kind = spans.select(
        *(span_col["entity_type"].alias(kind) for kind, span_col in span_cols.items())
    )
    unpivoted = types_by_kind.unpivot([], list(span_cols), "kind", "types").select(
        "kind", F.explode("types").alias("entity_type")
    )
    # Include a row for every rule's entity type, even if the rule never matches.
    rule_types = F.explode(F.lit([rule.entity_type for rule in rules])).alias(
        "entity_type"
    )
    configured_types = reviews.sparkSession.range(1, numPartitions=1).select(rule_types)
    counts = (
        unpivoted.unionByName(configured_types, allowMissingColumns=True)
        .groupBy("entity_type")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in span_cols))
    )
    return counts.withColumns(
        {
            "span_precision": F.try_divide("hits", "predicted"),
            "span_recall": F.try_divide("hits", "labelled"),
        }
    )
