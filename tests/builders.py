"""Builders for small test inputs. All names, numbers and conversations in the tests are synthetic."""

import json
import struct
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callveil.schemas import TABLES

START = datetime(2025, 3, 9, 1, 0)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_chunk(name: bytes, payload: bytes) -> bytes:
    return name + struct.pack("<I", len(payload)) + payload + b"\0" * (len(payload) % 2)


def make_wav(
    samples, rate=1000, bits=16, channels=1, before=b"", after=b"", encoding=1
) -> bytes:
    """Build a WAV file from interleaved signed `samples`, with optional chunks before and after the data chunk."""
    sample_width = bits // 8
    data = b"".join(
        (
            bytes([s + 128])
            if bits == 8
            else s.to_bytes(sample_width, "little", signed=True)
        )
        for s in samples
    )
    header = struct.pack(
        "<HHIIHH",
        encoding,
        channels,
        rate,
        rate * channels * sample_width,
        channels * sample_width,
        bits,
    )
    return make_chunk(
        b"RIFF",
        b"WAVE"
        + make_chunk(b"fmt ", header)
        + before
        + make_chunk(b"data", data)
        + after,
    )


def make_nonsilent_wav(seconds: float, rate=200, level=3) -> bytes:
    """Build a WAV file with no silent frames."""
    return make_wav([level + i % 5 for i in range(int(seconds * rate))], rate)


def recording_row(key: str, content: bytes, minutes=0) -> tuple:
    return key, at(minutes), len(content), content


def word_item(content, start=None, end=None) -> dict:
    alternative = {"confidence": "0.99", "content": content}
    return {
        "type": "pronunciation",
        "start_time": start,
        "end_time": end,
        "alternatives": [alternative],
    }


def pii_item(start, end, *entity_types, confidence="1.0") -> dict:
    redactions = [
        {"confidence": confidence, "type": entity_type, "category": "PII"}
        for entity_type in entity_types
    ]
    return {
        **word_item("[PII]", start, end),
        "alternatives": [{"content": "[PII]", "redactions": redactions}],
    }


def transcript_json(items, text=None) -> str:
    """Build a transcript JSON document. `text` defaults to the space-joined item contents."""
    if text is None:
        text = " ".join(item["alternatives"][0]["content"] for item in items)
    return json.dumps(
        {"results": {"transcripts": [{"transcript": text}], "items": items}}
    )


def transcript_row(audio_key: str, body: str, minutes=0) -> tuple:
    """Build the `transcript_files` row for a recording."""
    return f"redacted-{audio_key}.json", at(minutes), body


def upload_event(
    key,
    minutes=0,
    writer="ROLE:recorder",
    name="ObjectCreated:Put",
    bucket="audio-bucket",
    size=1,
) -> dict:
    return {
        "eventSource": "aws:s3",
        "eventTime": at(minutes).isoformat(timespec="microseconds") + "Z",
        "eventName": name,
        "userIdentity": {"principalId": writer},
        "s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}},
    }


def transcript_event(audio_key: str, minutes=0) -> dict:
    return upload_event(
        f"redacted-{audio_key}.json",
        minutes,
        "SERVICE:speech",
        bucket="transcriptions-bucket",
    )


def delivery_row(delivery_id: int, *records, minutes=0) -> tuple:
    return delivery_id, at(minutes), json.dumps({"Records": records})


def spoken_word_rows(
    job_id: int, audio_key: str, words: str | list, minutes=0
) -> list[tuple]:
    """Build the `spoken_words` rows for a call. Word n spans 400n to 400n + 300 ms."""
    contents = words.split(" ") if isinstance(words, str) else words
    return [
        (job_id, audio_key, n, 400 * n, 400 * n + 300, w, 0.9, at(minutes))
        for n, w in enumerate(contents)
    ]


def append_table_file(folder, name: str, rows: list[tuple]) -> None:
    """Append `rows` to a table as a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, path / "_unfinished")
    (path / "_unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_warehouse(folder, sample_dir: str, **tables: list[tuple]) -> str:
    """Write a warehouse with the given rows. Rules and lexicon default to the sample's; other tables default to empty."""
    for name in ("pii_rules", "sentiment_lexicon"):
        default_rows = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        tables.setdefault(name, [tuple(row.values()) for row in default_rows])
    for name in TABLES:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)
