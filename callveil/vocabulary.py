"""Constant names, codes and messages used in stored documents, tables and notifications.

Other systems match on these values, so they are part of the public interface.
"""

# The default placeholder for PII in a transcript, and its redaction category.
TAG = "[PII]"
REDACTION_CATEGORY = "PII"

# PII entity types that can be detected.
ENTITY_TYPES = (
    "ADDRESS",
    "BANK_ACCOUNT_NUMBER",
    "BANK_ROUTING",
    "CREDIT_DEBIT_CVV",
    "CREDIT_DEBIT_EXPIRY",
    "CREDIT_DEBIT_NUMBER",
    "EMAIL",
    "NAME",
    "PHONE",
    "PIN",
    "SSN",
)
ALL_TYPES = "ALL"
UNKNOWN_TYPE = "UNKNOWN"

# Audio formats that a deployment can be configured to use.
MEDIA_FORMATS = ("mp3", "mp4", "wav", "flac", "amr", "ogg", "webm")

# Recording K has the transcript `redacted-K.json` and the muted copy `<stem>-redacted<extension>`.
TRANSCRIPT_PREFIX = "redacted-"
COPY_MARKER = "-redacted"

# The source, URI scheme and event-name prefixes of storage notifications.
STORAGE_SOURCE = "aws:s3"
STORAGE_SCHEME = "s3://"
CREATED_EVENT = "ObjectCreated:"
REMOVED_EVENT = "ObjectRemoved:"

# Reasons for skipping transcription of an upload.
SKIPPED_BY_SAMPLING = "PROBABILITY_SKIP_TRANSCRIPTION_S3_EVENT"
SKIPPED_AS_SELF_WRITTEN = "SKIPPED_TRANSCRIPTION_S3_EVENT"

# Outcomes of transcription jobs.
STARTED = "STARTED"
TRANSCRIBED = "TRANSCRIBED"
NOT_TRANSCRIBED = "NOT_TRANSCRIBED"
NO_KEY_LIST = "NO_KEY_LIST"
ERROR = "ERROR"
OK = "OK"

# Statuses of an analyzed transcript. All but the first two are errors.
PII = "PII"
CLEAN = "CLEAN"
NOT_FOUND = "NOT_FOUND"
BAD_JSON = "BAD_JSON"
NO_TRANSCRIPT = "NO_TRANSCRIPT"
BAD_ITEMS = "BAD_ITEMS"

# Types of tag mismatch between a transcript's text and its items.
TEXT_ONLY = "TEXT_ONLY"
ITEMS_ONLY = "ITEMS_ONLY"

# Statuses of a mute request, in addition to NOT_FOUND.
MUTED = "MUTED"
NO_KEY = "NO_KEY"
NO_INTERVALS = "NO_INTERVALS"
BAD_KEY = "BAD_KEY"
BAD_INTERVAL = "BAD_INTERVAL"
UNSUPPORTED_FORMAT = "UNSUPPORTED_FORMAT"
REFUSED_KEY = "REFUSED_KEY"
FAULTY_COPY = "FAULTY_COPY"
UNSUPPORTED_LANGUAGE = "UNSUPPORTED_LANGUAGE"
MUTING_OFF = "MUTING_OFF"
KEY_TAKEN = "KEY_TAKEN"

# Statuses assigned to a listed file before or instead of analysis.
IGNORED = "IGNORED"
SUPERSEDED = "SUPERSEDED"
UNREADABLE = "UNREADABLE"

# Notification channels.
WEBHOOK = "webhook"
CHAT = "chat"

# Messages used in responses, reports and alerts.
JOB_STARTED_MESSAGE = "Transcription job started successfully"
JOB_FAILED_MESSAGE = (
    "Error starting transcription job. Make sure object exists in the bucket."
)
PII_MESSAGE = "Analysis complete"
CLEAN_MESSAGE = "No PII detected in call recording"
ANALYSIS_FAILED_MESSAGE = "Error analyzing audio recording"
NO_KEY_MESSAGE = "s3ObjectKey is required"
NO_INTERVALS_MESSAGE = "muteTimeStamps is required"
MUTED_MESSAGE = "Audio redacted successfully"
CHAT_ALERT_FORMAT = "PII detected in Call Recording:\n\nKey: *%s*.\n\nBucket: *%s*"
