"""Document keys and join helpers that let operators work on narrow rows and avoid shuffling the text."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callveil.scale.joins import (
    broadcast_if_small,
    fits_broadcast,
    bloom_filter_by_keys,
)
from callveil.session import materialize_as_table

WORD = r"[^\x20\x09-\x0D]+"


def document_key(table_alias: str = "") -> Column:
    """Return a struct column `key` containing a document's `doc_id` and a hash of its `text`.

    The key is never null and distinguishes texts that share an id. `table_alias` selects one side of a join.
    """
    doc_id, text = (
        F.col(f"{table_alias}.{name}" if table_alias else name)
        for name in ("doc_id", "text")
    )
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias(
        "key"
    )


def with_row_order(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return `docs` as a Parquet scan, materializing it if needed, and a sort key for its current row order."""
    try:
        docs.select(_file_position(docs))
    except AnalysisException:
        docs = materialize_as_table(docs, "ordered-documents")
    return docs, _file_position(docs)


def _file_position(docs: DataFrame) -> Column:
    # Spark numbers its part files, so sort by name length first: a longer name has a larger part number.
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        F.length(metadata["file_name"]), metadata["file_name"], metadata["row_index"]
    )


def split_label(docs: DataFrame) -> Column:
    """Return a string that identifies each row's file split in a Parquet scan and sorts in split order."""
    metadata = docs.metadataColumn("_metadata")
    name = metadata["file_name"]
    path_hash = F.xxhash64(metadata["file_path"])
    return F.format_string(
        "%05d%s %016x%020d",
        F.length(name),
        name,
        path_hash,
        metadata["file_block_start"],
    )


def is_in_file_order(docs: DataFrame) -> bool:
    """Check that each file split of `docs` reaches a single task intact and in order. Reads no data columns."""
    row_offset = (
        F.monotonically_increasing_id() - docs.metadataColumn("_metadata")["row_index"]
    )
    splits = docs.select(
        split_label(docs).alias("split"), row_offset.alias("drift")
    ).groupBy("split")
    return (
        splits.agg((F.min("drift") < F.max("drift")).alias("broken"))
        .filter("broken")
        .isEmpty()
    )


def join_documents(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to narrow decision rows on `key`. The two sides are aliased `docs` and `decisions`."""
    return _join_on_document_key(
        docs, broadcast_if_small(materialize_as_table(decisions, "decisions")), how
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is not in `rejected`, preserving all columns.

    If there are too many keys to broadcast, only the rows that match a Bloom filter of the keys are shuffled.
    """
    keys = materialize_as_table(rejected.select("key"), "decisions")
    if fits_broadcast(keys):
        return _join_on_document_key(docs, F.broadcast(keys), "left_anti")
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    false_positives = bloom_filter_by_keys(keyed_docs, keys, "key").join(
        keys, "key", "left_anti"
    )
    return (
        bloom_filter_by_keys(keyed_docs, keys, "key", how="anti")
        .union(false_positives)
        .select("row.*")
    )


def _join_on_document_key(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    return docs.alias("docs").join(
        decisions.alias("decisions"),
        document_key("docs") == F.col("decisions.key"),
        how,
    )


def deduplicate_by_key(
    docs: DataFrame, duplicate_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Deduplicate the rows matching `duplicate_keys` by `key` and `extra_cols`. Only those rows are shuffled."""
    duplicate_keys = materialize_as_table(duplicate_keys.select("key"), "repeated-rows")
    if duplicate_keys.isEmpty():
        return docs
    duplicates = join_documents(docs, duplicate_keys, "left_semi").select(
        document_key(), F.struct("*").alias("row")
    )
    window = Window.partitionBy("key", *(f"row.{name}" for name in extra_cols)).orderBy(
        F.col("row").cast("string")
    )
    deduplicated = duplicates.withColumn("number", F.row_number().over(window)).filter(
        F.col("number") == 1
    )
    return drop_documents(docs, duplicate_keys).union(deduplicated.select("row.*"))
