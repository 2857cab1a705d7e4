"""Detect license notices in documents using only DataFrame functions.

A notice is a tiny part of its document, so a whole-document MinHash would miss it. Instead, MinHash signatures are
computed for overlapping document windows and short template chunks. A collision in any LSH band makes the template a
candidate, which is then verified by exact shingle containment.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.llm.documents import document_key, join_documents
from callveil.llm.license_notices import MENTIONS, TAG_LABEL
from callveil.scale.joins import attach, fits_broadcast, bloom_filter_by_keys
from callveil.session import materialize

_WORD = r"[\p{L}\p{N}]+"
# An SPDX tag contains a single license id, or several joined by operators.
_TAG = rf"(?i){TAG_LABEL}:?((?:[ \t(]*+[\w.+-]++[ \t)]++(?:or|and|with)(?=[ (]))*+[\s(]*+[\w.+-]++)"
_ID_SEPARATOR = r"(?:-only|-or-later)?[+.]*(?:[\s()]+|$)"
# Truncate hashes to 31 bits so their products do not overflow a long.
_HASH_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class BandingConfig:
    """MinHash LSH settings. A match must contain at least `min_containment` of a template's distinct word shingles.

    Windows of `window` shingles start every `stride` shingles, so any `piece` consecutive shingles fall within one
    window. The band count ensures that a window and a template chunk sharing even one shingle collide with probability
    at least `collision`. Every match shares at least one shingle, and each additional one raises that probability.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    window: int = 8
    stride: int = 6
    rows_per_band: int = 1
    collision: float = 0.999
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.stride < self.window
            and self.shingle_words >= 1
            and self.rows_per_band >= 1
        ):
            raise ValueError(
                "need 1 <= stride < window, and at least one word per shingle and row per band"
            )
        if not (0 < self.min_containment <= 1 and 0 < self.collision < 1):
            raise ValueError("min_containment and collision must lie between 0 and 1")

    @property
    def piece(self) -> int:
        return self.window - self.stride + 1

    @property
    def bands(self) -> int:
        min_similarity = 1 / (self.window + self.piece - 1)
        return math.ceil(
            math.log1p(-self.collision)
            / math.log1p(-(min_similarity**self.rows_per_band))
        )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: BandingConfig = BandingConfig(),
    mentions: Sequence[str] = MENTIONS,
) -> DataFrame:
    """Return one row per document and declared license.

    `docs` has `doc_id` and `text`; `templates` has `license` and `text`. Texts are compared in full, tokenized into
    lowercase runs of letters and digits. The result has `key`, `doc_id`, `license`, the highest `containment` among the
    license's templates, and `near_word`, the word offset of the first window that retrieved a matching template.

    Related licenses share most of their wording, so `templates` may also have `required`, an array of phrases. Such a
    template matches only documents that contain every phrase word for word, outside of `mentions`. A template with a
    `tag` matches only if an SPDX tag contains that exact id, with or without `-only` or `-or-later`.

    The containment threshold is inclusive. Documents and templates that are null, empty or shorter than one shingle
    never match. Null ids and licenses are treated as ordinary values. Duplicate rows count once. Extra columns are
    ignored regardless of name, and the result is empty if either input is empty.
    """
    phrases = (
        F.col("required")
        if "required" in templates.columns
        else F.lit(None).cast("array<string>")
    )
    required = F.transform(
        F.filter(F.transform(phrases, _extract_words), lambda words: F.size(words) > 0),
        _join_words_padded,
    )
    tag = F.lower("tag" if "tag" in templates.columns else F.lit(None)).alias("tag")
    tokenized_templates = _with_words(
        templates.select("license", "text", required.alias("required"), tag).distinct()
    )
    tokenized_templates = materialize(
        tokenized_templates.withColumn("template", F.xxhash64("text"))
    )
    template_bands = _band_keys(
        tokenized_templates.select("template", "words"),
        config.piece,
        config.piece,
        config,
    )
    lsh_index = materialize(template_bands.select("band_key", "template").distinct())

    windows = _band_keys(
        _with_words(docs.select(document_key(), "text")),
        config.window,
        config.stride,
        config,
    )
    doc_bands = windows.select("key", "start", "band_key")
    doc_bands = (
        doc_bands
        if fits_broadcast(lsh_index)
        else materialize(bloom_filter_by_keys(doc_bands, lsh_index, "band_key"))
    )
    collisions = attach(doc_bands, lsh_index, "band_key", ["key"], "inner")
    template_hits = collisions.groupBy("key", "template").agg(
        F.min("start").alias("start")
    )
    hits_by_doc = template_hits.groupBy("key").agg(
        F.collect_list(F.struct("template", "start")).alias("retrieved")
    )

    candidate_docs = _with_words(
        join_documents(docs, hits_by_doc).select("decisions.*", "docs.text")
    )
    normalized_text = _join_words_padded(F.col("words"))
    for mention in mentions:
        normalized_text = F.replace(
            normalized_text,
            _join_words_padded(_extract_words(F.lit(mention))),
            F.lit(" - "),
        )
    tags = F.split(
        F.lower(F.array_join(F.regexp_extract_all("text", F.lit(_TAG)), " ")),
        _ID_SEPARATOR,
    )
    feature_cols = (
        _shingles(config, _join_words).alias("present"),
        normalized_text.alias("wording"),
        tags.alias("tags"),
    )
    candidates = (
        candidate_docs.select("key", "retrieved", *feature_cols)
        .select("*", F.inline("retrieved"))
        .drop("retrieved")
    )
    template_shingles = F.array_distinct(_shingles(config, _join_words)).alias("wanted")
    template_shingles = materialize(
        tokenized_templates.select(
            "template", "license", "required", "tag", template_shingles
        )
    )
    tag_matches = F.isnull("tag") | F.array_contains("tags", F.col("tag"))
    phrases_match = F.isnull("required") | F.forall(
        "required", lambda phrase: F.contains("wording", phrase)
    )
    containment = F.when(
        tag_matches & phrases_match,
        F.size(F.array_intersect("present", "wanted")) / F.size("wanted"),
    )
    scored_pairs = attach(
        candidates, template_shingles, "template", ["key"]
    ).withColumn("containment", containment)
    matches = scored_pairs.filter(F.col("containment") >= config.min_containment)
    best_matches = matches.groupBy("key", "license").agg(
        F.max("containment").alias("containment"), F.min("start").alias("at")
    )
    return best_matches.select(
        "key", "key.doc_id", "license", "containment", F.col("at").alias("near_word")
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", _extract_words(F.col("text")))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)


def _join_words_padded(words: Column) -> Column:
    """Join words with spaces and pad both ends so that substring searches match only whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _join_words(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)


def _hash_words(words: list[Column]) -> Column:
    return F.xxhash64(*words).bitwiseAND(_HASH_MASK)


def _shingles(
    config: BandingConfig, combine: Callable[[list[Column]], Column]
) -> Column:
    """Return the shingles of the `words` column, each reduced to a single value by `combine`."""
    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - config.shingle_words + 1, F.lit(0))
    )
    offsets = range(1, config.shingle_words)
    return F.transform(
        first_words,
        lambda word, i: combine(
            [word, *(F.get("words", i + offset) for offset in offsets)]
        ),
    )


def _band_keys(
    df: DataFrame, width: int, stride: int, config: BandingConfig
) -> DataFrame:
    """Return one row per window of `words` and LSH band, with the window's `start` and the `band_key`.

    Windows and bands are exploded into rows and the minimum is taken across columns, so these steps all use codegen.
    """
    hashed = df.withColumn("hashes", _shingles(config, _hash_words))
    count = F.size("hashes")
    starts = F.when(
        count > 0,
        F.sequence(
            F.lit(0), F.greatest(count - width + stride - 1, F.lit(0)), F.lit(stride)
        ),
    )
    indices = (F.least(F.col("start") + offset, count - 1) for offset in range(width))
    hash_cols = {
        f"member_{offset}": F.zeroifnull(F.get("hashes", index))
        for offset, index in enumerate(indices)
    }
    windows = hashed.withColumn("start", F.explode(starts)).withColumns(hash_cols)

    rng = random.Random(config.seed)
    factors = [
        [rng.getrandbits(31) | 1 for _ in range(config.rows_per_band)]
        for _ in range(config.bands)
    ]
    banded = windows.withColumn(
        "factors",
        F.explode(F.array(*(F.struct(*map(F.lit, band)) for band in factors))),
    )
    minhashes = [
        F.least(
            *(
                (F.col(name) * F.col(f"factors.col{row + 1}")).bitwiseAND(_HASH_MASK)
                for name in hash_cols
            )
        )
        for row in range(config.rows_per_band)
    ]
    return banded.withColumn("band_key", F.xxhash64("factors.col1", *minhashes))
