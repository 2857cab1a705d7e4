"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "vor", "ßu", "ni", "qua", "dex")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row size start end shard position slots first source_key fingerprint leader words template stratum steps kept
    bucket copies variant unique place part label draw tie host path shape docs decisions count all""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "a\0b\u00a0c\u2028d",
    "🎵 İß ΣΑΣ",
    "one two three",
    "\n\nline\r\nline\n",
]


def random_text(seed, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, entries):
    """Build a documents DataFrame from texts (numbered from 0) or row tuples. Missing trailing fields get defaults."""
    rows = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(entries)
    ]
    return spark.createDataFrame(
        [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    """Add columns that collide with internal column names. Operators must neither read them nor fail on them."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
