"""A token tagger that detects PII from word shape and context, even where no rule has a matching cue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from callveil.functions.arrays import evaluate_once
from callveil.functions.spans import labelled_spans
from callveil.learning.classifier import (
    Classifier,
    TrainingConfig,
    make_feature,
    publish_model,
)
from callveil.operators.calls import CALL_KEY, aggregate_calls, words_with_offsets
from callveil.operators.detection import is_digit_word
from callveil.operators.redaction import flag_redacted_words
from callveil.rules import Rule
from callveil.scale.joins import bloom_filter_by_keys
from callveil.session import materialize
from callveil.sinks.outputs import Outputs

NOT_PII = "NONE"
TRAINING = TrainingConfig(buckets=1 << 14, iterations=20, penalty=1e-6)
CALL_TRAINING = TrainingConfig(buckets=1 << 15, iterations=30, penalty=1e-6)


def _token_shape(token: Column) -> Column:
    """Return the word shape: `Xx` for a capitalized word, `999-99` for digits, `#` for a spelled-out digit."""
    letter_shape = F.regexp_replace(
        F.regexp_replace(token, r"[\p{L}&&\P{Lu}]+", "x"), r"\p{Lu}+", "X"
    )
    shape = F.regexp_replace(letter_shape, "[0-9]", "9")
    special_cases = F.when(token.contains("@"), "@").when(is_digit_word(token), "#")
    # Fast path: most tokens are plain lowercase words, which a single match identifies.
    return special_cases.when(token.rlike(r"\A[a-z]++\z"), "x").otherwise(shape)


def _normalize_token(token: Column, shape: Column) -> Column:
    """Lowercase a token and mask its digits so that the model cannot memorize personal numbers."""
    lower = F.lower(token)
    may_have_digits = shape.contains("9") | (shape == "@")
    return (
        F.when(shape == "#", "#")
        .when(may_have_digits, F.regexp_replace(lower, "[0-9]", "9"))
        .otherwise(lower)
    )


def tokenize(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Split text on spaces into one row per token: the ID column, `pos`, `token`, `token_start` and `token_end`."""
    tokens = texts.select(
        id_col, F.posexplode(F.split(text_col, " ")).alias("pos", "token")
    )
    token_end = F.sum(F.length("token")).over(
        Window.partitionBy(id_col).orderBy("pos")
    ).cast("int") + F.col("pos")
    with_offsets = tokens.withColumns(
        {"token_start": token_end - F.length("token"), "token_end": token_end}
    )
    return with_offsets.filter(F.col("token") != "")


def with_features(tokens: DataFrame, *key_cols: str) -> DataFrame:
    """Replace `token` with `features` of the token and its neighbours in the same text, ordered by `pos`."""
    text_window = Window.partitionBy(*key_cols).orderBy("pos")
    with_shapes = tokens.withColumn("shape", _token_shape(F.col("token")))
    normalized = with_shapes.withColumn(
        "word", _normalize_token(F.col("token"), F.col("shape"))
    )

    def get_word(offset: int) -> Column:
        return F.lead("word", offset).over(text_window)

    def get_shape(offset: int) -> Column:
        return F.lead("shape", offset).over(text_window)

    # Forward-fill the last bigram before a number, name or code as its cue, however many tokens the value spans.
    is_plain = (F.col("shape") == "x") | F.col("shape").rlike(r"\A(?:x|X)\W?\z")
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    with_bigrams = normalized.withColumn(
        "pair", F.when(is_plain, F.concat_ws(" ", get_word(-1), "word"))
    )
    cue = F.last("pair", ignorenulls=True).over(preceding_window)
    shape = F.col("shape")
    features = F.array(
        make_feature("word", F.col("word")),
        make_feature("shape", shape),
        make_feature("cue", cue, shape),
        make_feature("before", get_word(-1), shape),
        make_feature("two before", get_word(-2), shape),
        make_feature("after", get_word(1), shape),
        make_feature("two after", get_word(2), shape),
        make_feature("shapes before", get_shape(-2), get_shape(-1), shape),
        make_feature("shapes around", get_shape(-1), shape, get_shape(1)),
        make_feature("shapes after", shape, get_shape(1), get_shape(2)),
    )
    return with_bigrams.select(
        *(name for name in tokens.columns if name != "token"),
        features.alias("features")
    )


def tag_tokens(tokens: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace `features` with `predicted_type`, an entity type or `NONE`."""
    return (
        classifier.predict(tokens)
        .withColumnRenamed("predicted", "predicted_type")
        .drop("scores")
    )


def _labelled_tokens(reviews: DataFrame) -> DataFrame:
    """Return excerpt tokens with their features and `label`, which is null for unannotated excerpts."""
    annotations = reviews.select(
        "review_id",
        "held_out",
        evaluate_once(labelled_spans(F.col("pii_spans"))).alias("spans"),
    )
    overlapping_spans = F.filter(
        "spans",
        lambda s: (s["first"] < F.col("token_end"))
        & (s["last"] >= F.col("token_start")),
    )
    label = F.when(
        F.isnotnull("spans"),
        F.coalesce(F.array_min(overlapping_spans["entity_type"]), F.lit(NOT_PII)),
    )
    tokens = with_features(tokenize(reviews, "review_id", "excerpt"), "review_id")
    return (
        tokens.join(annotations, "review_id")
        .withColumn("label", label)
        .drop("pos", "spans")
    )


def _call_tokens(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each call's `words_with_offsets` into rows, replacing their content with features."""
    words = calls.select(*CALL_KEY, *extra_cols, F.inline(words_with_offsets()))
    return with_features(
        words.withColumn("token", F.trim("content")).drop("content"), *CALL_KEY
    )


def _reviewed_words(spoken_words: DataFrame, job_reviews: DataFrame) -> DataFrame:
    """Return the words of calls that have a completed review, with their features and `label`."""
    reviews = job_reviews.filter(F.isnotnull("pii_spans")).select("job_id", "pii_spans")
    calls = aggregate_calls(bloom_filter_by_keys(spoken_words, reviews, "job_id")).join(
        reviews, "job_id"
    )

    def add_label(word: Column) -> Column:
        covering_spans = F.filter(
            "pii_spans",
            lambda span: word["pos"].between(span["first_pos"], span["last_pos"]),
        )
        return word.withField(
            "label",
            F.coalesce(F.array_min(covering_spans["entity_type"]), F.lit(NOT_PII)),
        )

    return _call_tokens(calls.withColumn("words", F.transform("words", add_label)))


def train_tagger(reviews: DataFrame, config: TrainingConfig = TRAINING) -> Classifier:
    """Train on all annotated excerpts, for inference on other calls."""
    return Classifier.fit(
        _labelled_tokens(reviews.filter(F.isnotnull("pii_spans"))), config, NOT_PII
    )


def train_call_tagger(
    spoken_words: DataFrame,
    job_reviews: DataFrame,
    reviews: DataFrame,
    config: TrainingConfig = CALL_TRAINING,
) -> Classifier:
    """Train one tagger for all languages on reviewed calls and annotated excerpts, excluding held-out data."""
    call_tokens = _reviewed_words(spoken_words, job_reviews.filter(~F.col("held_out")))
    excerpt_tokens = _labelled_tokens(
        reviews.filter(F.isnotnull("pii_spans") & ~F.col("held_out"))
    )
    return Classifier.fit(
        call_tokens.select("features", "label").union(
            excerpt_tokens.select("features", "label")
        ),
        config,
        NOT_PII,
    )


def _group_tagged_runs(
    tokens: DataFrame, classifier: Classifier, *extra_cols: str
) -> GroupedData:
    """Tag tokens and group them into runs of consecutive words with the same predicted `entity_type`."""
    tagged = tag_tokens(tokens, classifier).filter(F.col("predicted_type") != NOT_PII)
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*CALL_KEY, "predicted_type").orderBy("place")
    )
    return tagged.withColumn("run", run_id).groupBy(
        *CALL_KEY, *extra_cols, F.col("predicted_type").alias("entity_type"), "run"
    )


def tag_calls(calls: DataFrame, classifier: Classifier) -> DataFrame:
    """Predict PII spans in calls with a `language` column, using the output schema of `detect_in_any_language`."""
    runs = _group_tagged_runs(_call_tokens(calls, "language"), classifier, "language")
    spans = runs.agg(
        F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
    )
    return spans.withColumn("evidence", F.lit("tagger")).drop("run")


def find_missed_pii(
    calls: DataFrame, rules: Sequence[Rule], classifier: Classifier
) -> DataFrame:
    """Return the positions and times of word runs that the tagger flags as PII but the rules leave unredacted.

    The results show gaps in rule coverage and can be muted directly. The output contains no transcript text.
    """
    words = (
        flag_redacted_words(calls, rules)
        .withColumn("token", F.trim("content"))
        .drop("content")
    )
    runs = _group_tagged_runs(
        with_features(words, *CALL_KEY).filter(~F.col("is_hidden")), classifier
    )
    return runs.agg(
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    ).drop("run")


def train_and_predict_pii_tags(
    reviews: DataFrame, outputs: Outputs, config: TrainingConfig = TRAINING
) -> DataFrame:
    """Train on annotated excerpts that are not held out, and write token tags for all excerpts to `predictions`."""
    tokens = materialize(_labelled_tokens(reviews))
    classifier = Classifier.fit(
        tokens.filter(F.isnotnull("label") & ~F.col("held_out")), config, NOT_PII
    )
    predictions = outputs.table("predictions").refresh(tag_tokens(tokens, classifier))
    is_actual_pii = F.col("label") != NOT_PII
    is_predicted_pii = F.col("predicted_type") != NOT_PII
    is_true_positive = is_actual_pii & (F.col("label") == F.col("predicted_type"))
    f1 = F.try_divide(
        2 * F.count_if(is_true_positive),
        F.count_if(is_actual_pii) + F.count_if(is_predicted_pii),
    )
    holdout = predictions.filter(F.isnotnull("label") & F.col("held_out"))
    publish_model(
        classifier, holdout.agg(F.count("*").alias("rows"), f1.alias("f1")), outputs
    )
    return predictions.drop("held_out", "label")
