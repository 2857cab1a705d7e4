"""Group near-duplicates by SimHash fingerprint (Charikar, STOC 2002), using a Gray-order index to find neighbours."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.llm.documents import document_key, drop_documents, deduplicate_by_key
from callveil.llm.gray_index import PAGE_SIZE, find_hamming_edges
from callveil.llm.texts import Texts, map_texts
from callveil.scale.components import connected_components
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize_as_table

SEED = 42

_SHINGLES_PER_STEP = 1 << 15


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `key` and 64-bit `fingerprint` of each row of `docs` (`doc_id`, `text`).

    The full text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates; ties give zero. A text with fewer than `shingle_words`
    words is treated as a single shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_fingerprints = partial(_fingerprints, shingle_words=shingle_words)
    return map_texts(
        docs.select(document_key(), "text"), compute_fingerprints, "fingerprint bigint"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's `key`, its `fingerprint` and the key of its group's canonical document (`leader`).

    Groups are connected components, with edges between fingerprints within Hamming distance `max_distance`. All texts
    without words therefore share a group. The canonical document has the smallest `doc_id`, with nulls last and ties
    broken by text hash. Duplicate rows get the same result. Extra columns are ignored regardless of name, and empty
    input returns no rows.
    """
    doc_fingerprints = materialize_as_table(
        simhash_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    unique_fingerprints = materialize_as_table(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )
    edges = find_hamming_edges(
        unique_fingerprints.select("fingerprint"), max_distance, page_size
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = materialize_as_table(components, "fingerprint-groups")
    canonical_by_root = components.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    canonical_by_fingerprint = salted_lookup_join(
        components, canonical_by_root, "root", ["fingerprint"]
    ).select("fingerprint", "leader")
    return salted_lookup_join(
        doc_fingerprints, canonical_by_fingerprint, "fingerprint", ["key"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs` to one canonical row per `simhash_groups` group, preserving all columns."""
    groups = materialize_as_table(
        simhash_groups(docs, shingle_words, max_distance), "near-duplicates"
    )
    is_canonical = F.col("key") == F.col("leader")
    duplicate_keys = (
        groups.filter(is_canonical).groupBy("key").count().filter(F.col("count") > 1)
    )
    return deduplicate_by_key(
        drop_documents(docs, groups.filter(~is_canonical)), duplicate_keys
    )


def _fingerprints(texts: Texts, shingle_words: int) -> dict:
    return {
        "fingerprint": [
            _fingerprint(text.lower().split(), shingle_words) for text in texts
        ]
    }


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
