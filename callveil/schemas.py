"""Explicit schemas for the input tables and the JSON documents in them. Schema inference is never used."""

TABLES = {
    "recordings": "audio_key string, modified_at timestamp_ntz, size_bytes bigint, content binary",
    "transcript_files": "transcript_key string, modified_at timestamp_ntz, body string",
    "spoken_words": """
        job_id bigint, audio_key string, pos int, start_ms bigint, end_ms bigint,
        content string, confidence double, emitted_at timestamp_ntz""",
    "regional_words": """
        job_id bigint, audio_key string, pos int, start_ms bigint, end_ms bigint,
        content string, confidence double, emitted_at timestamp_ntz, language_code string""",
    "job_reviews": """
        job_id bigint, heard_language string, held_out boolean,
        pii_spans array<struct<first_pos: int, last_pos: int, entity_type: string>>""",
    "object_events": "delivery_id bigint, received_at timestamp_ntz, body string",
    "transcribe_requests": """
        request_id bigint, received_at timestamp_ntz, object_keys array<string>, language_code string""",
    "analyze_requests": "request_id bigint, received_at timestamp_ntz, audio_key string",
    "mute_requests": """
        request_id bigint, received_at timestamp_ntz, audio_key string,
        mute_time_stamps array<struct<start_time: string, end_time: string>>""",
    "delivery_attempts": """
        attempt_id bigint, attempted_at timestamp_ntz, transcript_key string, channel string,
        http_status int, failure string""",
    "reviewed_calls": """
        review_id bigint, excerpt string, sentiment string, held_out boolean,
        pii_spans array<struct<span_start: int, span_end: int, entity_type: string>>""",
    "pii_rules": "entity_type string, regex string",
    "sentiment_lexicon": "term string, polarity int",
    "documents": "doc_id bigint, text string",
}

# Leaf fields are read as strings and cast later, so that one malformed value cannot invalidate its whole document.
TRANSCRIPT_ITEM = """
    struct<
        type: string,
        start_time: string,
        end_time: string,
        alternatives: array<struct<
            content: string,
            confidence: string,
            redactions: array<struct<confidence: string, type: string, category: string>>>>>"""

# The items dominate transcript parsing time, and few jobs need all of them. So there are three
# schemas: text only, text with each item left as raw JSON, and the fully parsed transcript.
_VERSIONS = "transcripts: array<struct<transcript: string>>"
TRANSCRIPT_TEXT = f"struct<results: struct<{_VERSIONS}>>"
TRANSCRIPT_OUTLINE = f"struct<results: struct<{_VERSIONS}, items: array<string>>>"
TRANSCRIPT = f"struct<results: struct<{_VERSIONS}, items: array<{TRANSCRIPT_ITEM}>>>"

STORAGE_NOTIFICATION = """
    struct<Records: array<struct<
        eventSource: string,
        eventTime: string,
        eventName: string,
        userIdentity: struct<principalId: string>,
        s3: struct<bucket: struct<name: string>, object: struct<key: string, size: string>>>>>"""
