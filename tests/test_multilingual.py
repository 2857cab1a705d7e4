"""Test multilingual PII detection. The call transcripts in this module are synthetic."""

from pyspark.sql import functions as F
from callveil.learning.classifier import Classifier, TrainingConfig
from callveil.learning.tagger import NOT_PII, tag_calls, train_call_tagger
from callveil.operators.calls import CALL_KEY, aggregate_calls, words_with_offsets
from callveil.operators.multilingual import call_languages, detect_in_any_language
from callveil.plans.multilingual import mute_in_job_language
from callveil.plans.muting import manifest_table
from callveil.queries.catalog import QUERIES
from callveil.settings import Settings
from tests.builders import at, spoken_word_rows
from tests.compare import rows

CALLS = {
    "es.wav": "Me llamo Inés Ruiz y vivo en Calle Mayor 12, clave cuatro dos cero uno.",
    "fr.wav": "Madame Côté-Roy, 12 rue de la Paix, cryptogramme 123",
    "unasked.wav": "cryptogramme 123",
    "switches.wav": "Hello, my PIN is 4821. Gracias, mi cuenta es 000123456789",
    "uncued.wav": "Put it under Ada Quill on Monday, and tell Zelda at ada@example.com",
    "cued.wav": "My name is Zelda. Yes, my name is Zelda",
}


def with_languages(tables, table_name):
    words = tables.table(table_name)
    return aggregate_calls(words).join(
        call_languages(words, tables.table("transcribe_requests")), list(CALL_KEY)
    )


def test_detects_pii_in_requested_and_spoken_languages(warehouse):
    requests = [
        (1, at(0), ["fr.wav"], "es-US"),
        (2, at(1), ["fr.wav"], "FR-ca"),
        (3, at(2), ["fr.wav"], " "),
    ]
    tables = warehouse(
        spoken_words=[
            row
            for n, (key, text) in enumerate(CALLS.items())
            for row in spoken_word_rows(n, key, text)
        ],
        transcribe_requests=[*requests, (4, at(0), ["es.wav", None], "es-US")],
    )
    calls = with_languages(tables, "spoken_words")
    detections = [
        (key, language, entity_type, CALLS[key][start:end], evidence)
        for _, key, language, entity_type, start, end, evidence in detect_in_any_language(
            calls
        ).collect()
    ]
    assert sorted(detections) == [
        ("cued.wav", "en", "NAME", "Zelda", "pattern"),
        ("cued.wav", "en", "NAME", "Zelda", "pattern"),
        ("es.wav", "es", "ADDRESS", "Calle Mayor 12", "pattern"),
        ("es.wav", "es", "NAME", "Inés Ruiz", "pattern"),
        ("es.wav", "es", "PIN", "cuatro dos cero uno", "pattern"),
        ("fr.wav", "fr", "ADDRESS", "12 rue de la Paix", "pattern"),
        ("fr.wav", "fr", "CREDIT_DEBIT_CVV", "123", "pattern"),
        ("fr.wav", "fr", "NAME", "Côté-Roy", "pattern"),
        ("switches.wav", "en", "PIN", "4821", "pattern"),
        ("switches.wav", "es", "BANK_ACCOUNT_NUMBER", "000123456789", "pattern"),
        ("uncued.wav", "en", "EMAIL", "ada@example.com", "pattern"),
        ("uncued.wav", "en", "NAME", "Ada Quill", "capitals"),
        ("uncued.wav", "en", "NAME", "Zelda", "known_name"),
    ]
    pin_detections = detect_in_any_language(calls, Settings(entity_types="PIN"))
    assert rows(pin_detections, "audio_key") == [("es.wav",), ("switches.wav",)]


def test_detects_localized_addresses_and_values_with_trailing_cues(warehouse):
    transcripts = [
        (
            "de",
            "Ada Quill am Apparat. Ich habe 4821 eingetippt, zu Hause im Lindenweg 4 in Altdorf.",
        ),
        (
            "es",
            "Queda por avenida de la Paz número 35, colonia Norte. Teléfono eh 0005550100",
        ),
        ("fr", "C'est 12 bis chemin des Lilas, pas place Neuve, appartement 3."),
    ]
    words = [
        (*row, code)
        for n, (code, text) in enumerate(transcripts)
        for row in spoken_word_rows(n, "a.wav", text)
    ]
    detections = detect_in_any_language(
        with_languages(warehouse(regional_words=words), "regional_words")
    )
    spans = sorted(rows(detections, "job_id", "span_start", "span_end", "entity_type"))
    assert [
        (entity_type, transcripts[n][1][start:end])
        for n, start, end, entity_type in spans
    ] == [
        ("NAME", "Ada Quill"),
        ("PIN", "4821"),
        ("ADDRESS", "Lindenweg 4 in Altdorf"),
        ("ADDRESS", "avenida de la Paz número 35, colonia Norte"),
        ("PHONE", "0005550100"),
        ("ADDRESS", "12 bis chemin des Lilas"),
        ("ADDRESS", "place Neuve, appartement 3"),
    ]


def test_exact_span_matches_meet_holdout_precision_and_recall(sample):
    reviews = sample.table("reviewed_calls").filter(
        "held_out AND excerpt IS NOT NULL AND pii_spans IS NOT NULL"
    )
    calls = reviews.selectExpr(
        "review_id AS job_id", "'review' AS audio_key", "excerpt AS text"
    )
    spans = detect_in_any_language(
        calls.withColumns({"language": F.lit("en"), "supported": F.lit(True)})
    )
    detected = set(rows(spans, "job_id", "span_start", "span_end", "entity_type"))
    labeled = {
        (review.review_id, *span)
        for review in reviews.collect()
        for span in review.pii_spans
    }
    assert len(detected & labeled) >= 0.8 * max(len(detected), len(labeled))


def test_flags_calls_in_unsupported_languages(warehouse):
    transcripts = [
        (" DE-de ", "Die Geheimzahl lautet 4821 für das Neue Konto"),
        ("pt-BR", "A senha é 4821"),
        (" ", "hello"),
    ]
    words = [
        (*row, code)
        for n, (code, text) in enumerate(transcripts)
        for row in spoken_word_rows(n, "a.wav", text)
    ]
    detections = detect_in_any_language(
        with_languages(warehouse(regional_words=words), "regional_words")
    )
    assert rows(detections.drop("audio_key")) == [
        (0, "de", "PIN", 22, 26, "pattern"),
        (1, "pt", None, None, None, "unsupported_language"),
    ]


def test_holdout_labels_do_not_leak_into_tagger_training(sample):
    def fit_weights(*reviews):
        tagger = train_call_tagger(
            sample.table("spoken_words"), *reviews, TrainingConfig(1 << 10, 2, 1e-6)
        )
        return tagger.labels, tagger.model.coefficientMatrix.toArray().round(6).tolist()

    relabeled_spans = F.transform(
        "pii_spans", lambda span: span.withField("entity_type", F.lit("FORGED"))
    )
    spans_col = F.when(F.col("held_out"), relabeled_spans).otherwise(F.col("pii_spans"))
    reviews = [sample.table("job_reviews"), sample.table("reviewed_calls")]
    assert fit_weights(
        *(table.withColumn("pii_spans", spans_col) for table in reviews)
    ) == fit_weights(*reviews)


def test_muting_meets_holdout_precision_and_recall(spark, large_sample):
    outcomes = QUERIES["mute_in_job_language"](spark, large_sample.folder)
    reviews = large_sample.table("job_reviews").filter(
        "held_out AND pii_spans IS NOT NULL"
    )
    words = (
        large_sample.table("spoken_words")
        .filter("content <> ''")
        .select("job_id", "pos")
        .distinct()
    )

    def is_in_spans(spans):
        return F.exists(
            spans,
            lambda span: F.col("pos").between(span["first_pos"], span["last_pos"]),
        ).eqNullSafe(True)

    is_muted = is_in_spans("stretches")
    is_pii = is_in_spans(
        F.filter("pii_spans", lambda span: span["entity_type"].isNotNull())
    )
    scored = words.join(outcomes, "job_id").join(reviews, "job_id")
    true_positives, n_muted, n_pii = scored.agg(
        *map(F.count_if, (is_muted & is_pii, is_muted, is_pii))
    ).first()
    assert true_positives >= 0.93 * n_pii and true_positives >= 0.75 * n_muted


def test_regional_detection_meets_holdout_precision_and_recall_per_language(
    spark, large_sample
):
    spans = QUERIES["detect_regional_pii"](spark, large_sample.folder).filter(
        "span_start IS NOT NULL"
    )
    detections = spans.groupBy("job_id").agg(
        F.collect_list(F.struct("span_start", "span_end")).alias("found")
    )
    reviews = large_sample.table("job_reviews").filter(
        "held_out AND pii_spans IS NOT NULL"
    )
    words = aggregate_calls(large_sample.table("regional_words")).select(
        "job_id", F.inline(words_with_offsets())
    )
    start, end, pos = map(F.col, ("span_start", "span_end", "pos"))
    is_detected = F.exists(
        "found", lambda span: (span["span_start"] < end) & (start < span["span_end"])
    )
    is_pii = F.exists(
        "pii_spans",
        lambda s: pos.between(s["first_pos"], s["last_pos"])
        & s["entity_type"].isNotNull(),
    )
    scored = (
        words.join(reviews, "job_id")
        .join(detections, "job_id", "left")
        .filter("heard_language IN ('de', 'es', 'fr')")
    )
    counts = rows(
        scored.groupBy("heard_language").agg(
            *map(F.count_if, (is_detected & is_pii, is_detected, is_pii))
        )
    )
    metrics = {
        language: (tp / n_pii, tp / n_detected)
        for language, tp, n_detected, n_pii in counts
    }
    assert len(metrics) == 3
    assert all(
        recall >= 0.93 and precision >= 0.75 for recall, precision in metrics.values()
    ), metrics


def test_tags_only_calls_selected_for_muting(warehouse, rules, outputs, monkeypatch):
    tables = warehouse(
        spoken_words=spoken_word_rows(1, "a.wav", "newer", minutes=5)
        + spoken_word_rows(2, "a.wav", "older")
    )
    tagged_jobs = []

    def spy_tag_calls(calls, tagger):
        tagged_jobs.extend(rows(calls, "job_id"))
        return tag_calls(calls, tagger)

    monkeypatch.setattr("callveil.plans.multilingual.tag_calls", spy_tag_calls)
    inputs = (
        tables.table("spoken_words"),
        tables.table("transcribe_requests"),
        tables.audio_bucket(),
    )
    outcomes = mute_in_job_language(*inputs, rules, Classifier((NOT_PII,)), outputs)
    assert tagged_jobs == rows(outcomes, "job_id") == [(1,)]
