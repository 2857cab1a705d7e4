"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage processes texts without truncation and returns no rows for empty input. All but the last pass extra columns
through unchanged, regardless of name. Rows with a null or duplicate `doc_id` are distinguished by their text.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callveil.llm.decontamination import drop_contaminated
from callveil.llm.quality import drop_low_quality
from callveil.llm.queries import plan_standard_mix, read_table, write_and_check_tokens
from callveil.llm.simhash import drop_near_duplicates
from callveil.session import build_session, materialize_as_table
from callveil.sinks.outputs import Outputs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language thresholds validated against the labels.

    Null and empty texts fail the base rules. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single copy of the document with the lowest id in each SimHash cluster.

    Null and empty texts have the same fingerprint, so they form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped. If a benchmark item is a common
    short phrase, the stage fails and reports the item's id instead of dropping clean documents as false positives.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count.

    A null source is treated as its own source. Null and empty texts contribute no words.
    """
    return plan_standard_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files in the shuffled order of the mix, and return each document's position and checksum.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows are each written.
    """
    return write_and_check_tokens(docs, folder, order_by=None)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as a Parquet table in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, sf_dir: str, outputs: Outputs) -> dict[str, int]:
    """Like `run`, but write to a job's output folder and return each stage's output document count.

    Each result is a table named after its stage, and the token store is written to the `tokens` subfolder. Rerunning
    an interrupted job with the same folder resumes after the last completed stage.
    """
    stages = dict(
        STAGES, token_output=partial(write_tokens, folder=f"{outputs.root}/tokens")
    )
    docs = read_table(spark, sf_dir, "documents")
    counts = {}
    for name, stage in stages.items():
        table = outputs.table(name)
        docs = (
            table.read() if table.exists() else table.append(stage(spark, docs, sf_dir))
        )
        counts[name] = docs.count()
    return counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="output folder; name it again to resume")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, count in build(spark, args.corpus, Outputs(spark, args.out)).items():
        print(f"{name}: {count} documents")


if __name__ == "__main__":
    main()
