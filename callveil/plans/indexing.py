"""Build indexes that map identifiers to the calls mentioning them, and keys to their rows in large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callveil.operators.calls import aggregate_calls
from callveil.operators.identifiers import IDENTIFIER_KEY, identifier_mentions
from callveil.rules import Rule
from callveil.session import run_concurrently
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import INDEXED_TABLES, Warehouse


def index_identifiers(
    spoken_words: DataFrame, rules: Sequence[Rule], secret: str, outputs: Outputs
) -> DataFrame:
    """Rebuild and return the `identifiers` table. It stores no plaintext values; query it with `find_calls`.

    Each file is sorted by hash to enable data skipping. The secret appears as a literal in the query plan, so redact
    it with `spark.sql.redaction.string.regex` wherever plans are logged.
    """
    mentions = identifier_mentions(aggregate_calls(spoken_words), rules, secret)
    return outputs.table("identifiers").refresh(
        mentions.sortWithinPartitions(*IDENTIFIER_KEY)
    )


def index_tables(warehouse: Warehouse) -> None:
    """Refresh the warehouse's key indexes for jobs that share them but do not track table changes themselves."""
    run_concurrently(
        warehouse.spark, *(warehouse.index(name).refresh for name in INDEXED_TABLES)
    )
