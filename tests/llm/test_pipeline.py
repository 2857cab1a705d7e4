"""Tests for the corpus pipeline on synthetic data with low-quality text, duplicates and benchmark contamination."""

import os
import subprocess
import sys
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

import corpus_pipeline
from callveil.llm.documents import document_key, drop_documents
from callveil.llm.token_store import TokenStore
from callveil.scale import joins
from callveil.session import materialize_as_table
from tests.compare import rows, count_shuffled_rows
from tests.llm.corpus import documents, random_text, with_conflicting_columns


def write_input_tables(spark, folder, entries, labels, benchmark_items):
    with_conflicting_columns(documents(spark, entries)).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    clean = [
        (n, random_text(n, 40), "en", "big" if n % 3 else None) for n in range(600)
    ]
    low_quality = [
        (1000 + n, random_text(-n, 40).replace(" ", "### ")) for n in range(1, 11)
    ] + [(1020, None), (1021, "go " * 50)]
    low_quality += [(1022, ""), (8, "the id of a clean document")]
    duplicates = [(2000 + n, clean[n][1].replace(" ", "\n")) for n in range(5)] + [
        clean[7]
    ]
    contaminated = [(3000, f"{random_text('a', 60_000)} {benchmark_text}")]
    labels = [(n, 1) for n in range(500)] + [(1000 + n, 0) for n in range(1, 6)]
    folder = write_input_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, benchmark_text)],
    )

    input_df = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize_as_table(stage(spark, docs, folder), name)
        ids_by_stage.append(
            [
                row.doc_id
                for file in sorted(docs.inputFiles())
                for row in spark.read.parquet(file).collect()
            ]
        )
    id_counts = list(map(Counter, ids_by_stage))
    for actual, expected in zip(
        id_counts, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert actual == Counter(entry[0] for entry in expected)
    # The "big" source (weight 1) is downsampled by half, and the null source (weight 2) is upsampled 2x.
    assert Counter(
        (doc_id % 3 > 0, count) for doc_id, count in id_counts[3].items()
    ) == {(True, 1): 200, (False, 2): 200}
    starts, sizes, written_ids = map(
        list, zip(*sorted(rows(docs, "start", "n_tokens", "doc_id")))
    )
    assert (
        written_ids == ids_by_stage[3] != sorted(written_ids)
        and starts == [0, *accumulate(sizes)][:-1]
    )


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    cli_args = [
        write_input_tables(
            spark,
            tmp_path,
            [None, *(random_text(n % 30, 40) for n in range(33))],
            [],
            [],
        ),
        f"{tmp_path}/out",
    ]
    write_tokens = corpus_pipeline.write_tokens

    def write_then_interrupt(*args, folder):
        write_tokens(*args, folder=folder)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "write_tokens", write_then_interrupt)
        corpus_pipeline.main(cli_args)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    corpus_pipeline.main(cli_args)
    assert [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()] == [
        33,
        30,
        30,
        30,
        30,
    ]
    assert sorted(
        rows(TokenStore(spark, f"{tmp_path}/out/tokens").documents(), "doc_id")
    ) == [*zip(range(1, 31))]


def test_write_tokens_preserves_row_order_of_in_memory_input(spark):
    doc_ids = [20, 17, 22, 7, 17, 0, 3, 5, 1, 9]
    written_df = corpus_pipeline.write_tokens(
        spark, documents(spark, [(n, random_text(n, n)) for n in doc_ids]), ""
    )
    assert [
        doc_id for _, doc_id in sorted(rows(written_df, "start", "doc_id"))
    ] == doc_ids


def test_drop_documents_shuffles_only_candidate_rows_above_broadcast_threshold(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = with_conflicting_columns(
        documents(
            spread_spark, [(None, None), *((n % 400, str(n)) for n in range(500))]
        )
    )
    filtered_df = drop_documents(
        docs, docs.filter("length(text) = 1").select(document_key())
    )
    assert rows(filtered_df) == rows(docs.filter("text IS NULL OR length(text) > 1"))
    # Each of the ten dropped documents shuffles three rows: its key, its Bloom filter word and the document itself.
    assert count_shuffled_rows(filtered_df) == 3 * 10


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_queries_run_without_package_installed_on_executors(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from callveil.llm import queries
from callveil.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for query in (queries.document_languages, queries.benchmark_leaks, queries.token_checksums):
    assert query(spark, {sample_dir!r}).toArrow().num_rows
"""
    run_kwargs = {"cwd": tmp_path, "env": {**os.environ, "PYTHONPATH": ""}}
    result = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        text=True,
        timeout=600,
        **run_kwargs,
    )
    assert result.returncode == 0, result.stderr[-2000:]
