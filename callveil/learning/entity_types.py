"""Predict a tag's entity type from its context words, to fill in missing types on detections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import split_into_runs
from callveil.functions.documents import (
    get_item_content,
    get_first_entity_type,
    parse_item,
    find_tagged_items,
)
from callveil.functions.times import interval_duration_ms, to_millis
from callveil.learning.classifier import (
    Classifier,
    TrainingConfig,
    make_feature,
    is_in_last_week,
    publish_model,
)
from callveil.operators.transcripts import read_tagged_transcripts
from callveil.session import materialize
from callveil.sinks.outputs import Outputs
from callveil.vocabulary import UNKNOWN_TYPE

TRAINING = TrainingConfig(buckets=1 << 12, iterations=15, penalty=1e-4)


def build_detection_features(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per detection with its `known_type` and `features`, which use only content and timing.

    A value may span several tags, so context is taken from around the whole run of consecutive tags.
    """

    def get_word(index: Column) -> Column:
        return F.lower(get_item_content(parse_item(F.get("items", index))))

    def build_contexts(run: Column, item: Column) -> Column:
        run_start = run[0]["place"]
        context = F.struct(
            F.array(*(get_word(run_start - offset) for offset in (1, 2, 3))).alias(
                "before"
            ),
            get_word(run_start + F.size(run)).alias("after"),
            (item["place"] - run_start).alias("place_in_run"),
            F.size(run).alias("run_length"),
            interval_duration_ms(
                to_millis(item["start_time"]), to_millis(item["end_time"])
            ).alias("length"),
        )
        return F.transform(
            item["tags"],
            lambda tag: context.withField("known_type", get_first_entity_type(tag)),
        )

    tag_runs = split_into_runs(
        find_tagged_items(F.col("items")),
        lambda previous, item: item["place"] == previous["place"] + 1,
    )
    contexts = F.transform(
        tag_runs,
        lambda run: F.flatten(F.transform(run, lambda item: build_contexts(run, item))),
    )
    detections = F.posexplode(F.flatten(contexts)).alias("detection_pos", "tag")
    prev_words = F.col("tag.before")
    features = F.array(
        make_feature("before", prev_words[0]),
        make_feature("two before", prev_words[1]),
        make_feature("pair before", prev_words[1], prev_words[0]),
        make_feature("three before", prev_words[2], prev_words[1], prev_words[0]),
        make_feature("after", F.col("tag.after")),
        make_feature(
            "place in run",
            prev_words[0],
            F.col("tag.place_in_run"),
            F.col("tag.run_length"),
        ),
        make_feature("length", F.floor(2 * F.log2(F.col("tag.length") + 1))),
    )
    exploded = read_tagged_transcripts(files).select(
        "transcript_key", *extra_cols, detections
    )
    return exploded.select(
        "transcript_key",
        "detection_pos",
        "tag.known_type",
        *extra_cols,
        features.alias("features")
    )


def train_and_predict_entity_types(
    files: DataFrame, outputs: Outputs, config: TrainingConfig = TRAINING
) -> DataFrame:
    """Train on labelled detections before the last week, and write a type for every detection to `predictions`."""
    detections = materialize(
        build_detection_features(
            files.withColumn("held_out", is_in_last_week(files)), "held_out"
        )
    )
    is_labelled = F.isnotnull("known_type")
    examples = detections.filter(is_labelled & ~F.col("held_out")).withColumnRenamed(
        "known_type", "label"
    )
    classifier = Classifier.fit(examples, config, fallback=UNKNOWN_TYPE)
    scored = (
        classifier.predict(detections)
        .withColumnRenamed("predicted", "predicted_type")
        .drop("scores")
    )
    predictions = outputs.table("predictions").refresh(scored)
    is_correct = (F.col("predicted_type") == F.col("known_type")).cast("int")
    holdout = predictions.filter(is_labelled & F.col("held_out"))
    publish_model(
        classifier,
        holdout.agg(F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")),
        outputs,
    )
    return predictions
