"""Check queries that have no exact SQL equivalent against brute-force reference results."""

from datetime import timedelta

import pytest
import regex

from callveil.queries.catalog import QUERIES
from callveil.queries.sql import build_statement, prepend_ctes
from tests.compare import query_duckdb, rows, reference_edit_distance


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_uploads_are_within_five_percent(spark, data_dir):
    query = "SELECT received_at::DATE AS day, object_key FROM storage_records WHERE is_upload"
    uploads = [
        tuple(row.values())
        for row in query_duckdb(data_dir, prepend_ctes(query)).to_pylist()
    ]
    estimates = QUERIES["approx_distinct_uploads"](spark, data_dir).collect()
    assert sorted(row.upload_day for row in estimates) == sorted(
        {day for day, _ in uploads}
    )
    for row in estimates:
        assert row.uploads == sum(day == row.upload_day for day, _ in uploads)
        for estimate, window_days in ((row.keys_day, 1), (row.keys_week, 7)):
            exact_count = len(
                {
                    key
                    for day, key in uploads
                    if timedelta(0) <= row.upload_day - day < timedelta(window_days)
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    lengths_by_type = {}
    for row in query_duckdb(
        data_dir, build_statement("pii_detections") + " WHERE start_ms <= end_ms"
    ).to_pylist():
        lengths_by_type.setdefault(row["entity_type"] or "UNKNOWN", []).append(
            row["end_ms"] - row["start_ms"]
        )
    estimates = QUERIES["approx_detection_length_quantiles"](spark, data_dir).collect()
    assert sorted(row.entity_type for row in estimates) == sorted(lengths_by_type)
    for row in estimates:
        lengths = lengths_by_type[row.entity_type]
        assert (row.lengths, row.max_ms) == (len(lengths), max(lengths))
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p90_ms, 0.9),
            (row.p99_ms, 0.99),
        ):
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths)
                <= (quantile + 0.02) * len(lengths) + 1
            )
            assert (
                sum(length <= estimate for length in lengths)
                >= (quantile - 0.02) * len(lengths) - 1
            )


def test_word_error_rates_match_reference_implementation(spark, data_dir):
    query = """
        SELECT c.audio_key, f.text AS service, c.text AS recognizer
        FROM call_texts AS c JOIN parsed_files AS f ON f.transcript_key = 'redacted-' || c.audio_key || '.json'
        WHERE c.is_newest AND NOT contains(f.text, '[PII]')"""
    expected = []
    for key, *texts in map(
        dict.values, query_duckdb(data_dir, prepend_ctes(query)).to_pylist()
    ):
        service_tokens, recognizer_tokens = (
            [token.lower() for token in regex.findall(r"[\p{L}\p{Nd}]+", text)]
            for text in texts
        )
        edits = reference_edit_distance(service_tokens, recognizer_tokens)
        expected.append(
            (
                key,
                len(service_tokens),
                len(recognizer_tokens),
                edits,
                edits / len(service_tokens) if service_tokens else None,
            )
        )
    assert (
        rows(QUERIES["recognizer_word_error_rate"](spark, data_dir))
        == sorted(expected, key=repr)
        != []
    )
