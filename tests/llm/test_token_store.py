"""Test that sequential and random-access reads of token files exactly match the tokenizers library."""

import os
import random
import zlib
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callveil.llm import token_store
from callveil.llm.dac import DirectCodes
from callveil.llm.documents import with_row_order
from callveil.llm.mixing import MixConfig, plan_mix
from callveil.llm.queries import TOKENIZER_FILE, token_checksums
from callveil.llm.texts import Texts
from callveil.llm.token_store import TokenFile, TokenStore
from callveil.llm.tokenizing import PieceEncoder
from callveil.objects import ObjectFolder
from tests.compare import rows, count_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("count", "distinct"),
    [(1, 1), (512, 300), (513, 5), (9001, 6000), (200_000, 2**20)],
)
def test_direct_codes_support_random_access_and_slicing(count, distinct):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, distinct, count)
    token_file = TokenFile(
        pa.array([None], pa.int64()), np.array([0, count]), DirectCodes.encode(ids)
    )
    codes = TokenFile.from_bytes(token_file.to_bytes()).codes
    indices = rng.permutation(count)
    assert (codes.take(indices) == ids[indices]).all()
    for start, stop in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))),
    ]:
        assert codes.slice(start, stop).tolist() == ids[start:stop].tolist()


def test_compresses_frequent_ids_and_rejects_other_file_formats():
    ids = np.array(reference_token_ids([random_text(1, 20_000)])[0])
    assert 8 * sum(
        section.nbytes for section in DirectCodes.encode(ids).sections()
    ) < 10 * len(ids)
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile.from_bytes(b"PAR1")


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piece_encoder_matches_full_text_encoding(name):
    rng = random.Random(2)
    fragments = [
        *"aZ9.,'!_ \n\t\r\v\x1cé×÷ßÿ\x85\xa0\u2003\u3000中🎵",
        " ",
        "\n",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = PieceEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), cache_bits=8
    )
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(14)))
                for _ in range(3000)
            ),
        ]
        ids = encoder.encode(Texts.of(pa.array(texts)))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids.data, ids.offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_store_round_trips_edge_cases_when_tasks_fail_after_writing(
    spread_spark, tmp_path, monkeypatch
):
    class FailOnceFolder(ObjectFolder):
        def write(self, key, content):
            super().write(key, content)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_store, "ObjectFolder", FailOnceFolder)
    entries = [
        (-5, random_text(0, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *((n // 2, random_text(n // 2, 30)) for n in range(40, 200)),
    ]
    entries.append((None, "no id"))
    store = TokenStore(spread_spark, str(tmp_path))
    store.write(
        with_conflicting_columns(documents(spread_spark, entries[::-1])),
        tokenizer_path(),
        end_id=50256,
        file_tokens=700,
    )

    expected = [
        [*ids, 50256] for ids in reference_token_ids([text for _, text in entries])
    ]
    offsets = list(accumulate(map(len, expected), initial=0))
    stream = list(chain(*expected))
    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.start) for row in actual] == [
        (entry[0], start) for entry, start in zip(entries, offsets)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert store.manifest().count() > 15

    valid_positions = [*range(0, len(stream), 97), *offsets[:-1], len(stream) - 1]
    positions_df = spread_spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, None, len(stream)]], "position bigint"
    )
    assert sorted(rows(store.tokens_at(positions_df))) == sorted(
        (pos, stream[pos]) for pos in valid_positions
    )


def test_store_preserves_mix_order(spark, tmp_path):
    docs_df = documents(spark, [random_text(n, 10) for n in range(40)])
    plan = plan_mix(docs_df, F.lit(1), MixConfig(2, block_words=20, shard_blocks=3))
    store = TokenStore(spark, str(tmp_path))
    plan.apply(docs_df, place="place").withColumn("_metadata", F.lit(0)).write.parquet(
        f"{tmp_path}/mix"
    )
    mixed_df = spark.read.parquet(f"{tmp_path}/mix")
    sampled_ids = plan.draws.orderBy("shard", "position").select("key.doc_id").collect()
    in_memory_df = spark.createDataFrame(mixed_df.orderBy("place").toArrow())
    cases = [(mixed_df, "place", sampled_ids), (*with_row_order(mixed_df), sampled_ids)]
    for df, order, expected in [*cases, (*with_row_order(in_memory_df), sampled_ids)]:
        store.write(df, tokenizer_path(), order_by=order)
        assert store.documents().orderBy("start").select("doc_id").collect() == expected


def test_preserves_row_order_across_file_splits_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    doc_ids = random.Random(5).sample(range(900), 900)
    session.conf.set("spark.sql.files.maxPartitionBytes", "12000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    table = pa.table({"doc_id": doc_ids, "text": [random_text(n, 30) for n in doc_ids]})
    (tmp_path / "docs").mkdir()
    # Spark reads the largest file splits first and packs small ones into a single task.
    for part_number, (start, stop) in enumerate(
        pairwise([0, 5, 700, 700, 712, 890, 900]), start=8
    ):
        pq.write_table(
            table[start:stop],
            tmp_path / "docs" / f"part-{part_number}.parquet",
            row_group_size=40,
        )
    docs_df = with_conflicting_columns(session.read.parquet(f"{tmp_path}/docs"))
    store = TokenStore(session, str(tmp_path))
    assert (
        docs_df.rdd.getNumPartitions() > 6
        and count_shuffled_rows(token_store._partition_into_runs(docs_df, None)) == 0
    )
    for input_df in (
        docs_df,
        docs_df.repartition(3, "doc_id"),
        docs_df.sortWithinPartitions("doc_id"),
    ):
        store.write(input_df, tokenizer_path(), order_by=None, file_tokens=3000)
        assert [
            row.doc_id for row in store.documents().orderBy("start").collect()
        ] == doc_ids


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer_path())
    assert store.documents().isEmpty()


def test_token_checksums_matches_reference_on_sample(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = [
        np.array([*doc_tokens, 0], "<u4")
        for doc_tokens in reference_token_ids([doc["text"] for doc in docs])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(doc_tokens), zlib.crc32(doc_tokens))
        for doc, doc_tokens, start in zip(docs, ids, offsets)
    ]
    assert sorted(rows(token_checksums(spark, sample_dir))) == expected
