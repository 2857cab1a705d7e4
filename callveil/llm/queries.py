"""Queries that run each operator with production settings on a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.llm.byte_bpe import ByteLevelBpe
from callveil.llm.chat import rotate_perspectives
from callveil.llm.decontamination import find_leaks
from callveil.llm.language_id import identify_languages, train_language_model
from callveil.llm.license_notices import builtin_templates
from callveil.llm.licenses import scan_licenses
from callveil.llm.mixing import MixPlan, plan_mix
from callveil.llm.quality import evaluate_quality
from callveil.llm.simhash import simhash_groups
from callveil.llm.suffix_dedup import remove_repeats
from callveil.llm.token_store import TokenStore
from callveil.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, label_pages
from callveil.session import new_checkpoint_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages`, `conversations` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the weak labels of pages with the same URL template."""
    return classify_urls(label_pages(read_table(spark, data_dir, "pages")), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark passage, with the matched item, edit distance and position."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "key.doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's offset and checksum as read back from the files."""
    return write_and_check_tokens(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the cutoffs certified for its language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked `held_out` from model training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return per-document removal counts and a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a license notice, with the license and its containment score."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), builtin_templates(spark)
    ).drop("key")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and return a hash of each result."""
    tokenizer = ByteLevelBpe(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    encoded = tokenizer.encode(read_table(spark, data_dir, "documents"), packed=True)
    with_counts = encoded.select(
        "doc_id",
        "ids",
        F.size("ends").cast("bigint").alias("n_tokens"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-1))).alias("n_chars"),
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias(
        "decoded_sha256"
    )
    return tokenizer.decode(with_counts).select(
        "doc_id", "n_tokens", *digests, "n_chars"
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the same size as the corpus, with weights cycling through 1, 2, 3 in source order."""
    return plan_mix(docs, F.col("source_rank") % 3 + 1)


def write_and_check_tokens(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    order_by: Column | str | None = "doc_id",
) -> DataFrame:
    """Write a token store and read back each document's `start`, `n_tokens` and `ids_crc32`.

    `folder` defaults to a new shared checkpoint path, and `tokenizer_dir` to the `TOKENIZER_DIR` environment variable.
    """
    folder = folder or new_checkpoint_path(docs.sparkSession, "tokens")
    store = TokenStore(docs.sparkSession, folder)
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store.write(docs, vocab_path, end_id=0, order_by=order_by)
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
