"""Group spelling variants: rare words that are one edit away from a far more frequent one."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import bind, closed_range, find_gaps
from callveil.llm.documents import document_key, drop_documents, join_documents
from callveil.llm.trie_frontier import find_one_edit_pairs
from callveil.scale.joins import attach, salted_lookup_join, bloom_filter_by_keys
from callveil.session import materialize_as_table

LATIN_LETTERS = r"A-Za-z\xC0-\xFF"

# For shorter words, a single edit usually produces another valid word.
MIN_LENGTH = 7


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and the ASCII-lowercased `word` for every maximal run of at least `min_length` `letters`.

    Null or empty texts produce no words, texts are never truncated, and duplicate rows produce duplicate words.
    Extra columns are ignored regardless of name.
    """
    words = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", _ascii_lower(F.col("word"))
    )


def _ascii_lower(word: Column) -> Column:
    return (
        F.when(F.octet_length(word) == F.length(word), F.lower(word))
        .when(word.rlike("[A-Z]"), F.translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and at least `min_count` occurrences.

    `n` is the word's count, and `n_near` is the number of eligible words at edit distance 1. `form` is the most
    frequent of those neighbours, provided it occurs at least `dominance` times as often; otherwise `form` and its count
    `form_n` are null. Resolving `form` transitively gives `root`, the group's canonical spelling.

    Ties go to the first word in code point order. Null words are excluded, duplicate rows count as occurrences, and
    there is no maximum word length. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if not dominance > 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    # A separate length filter would be pushed down below the aggregation, where it would recompute every word.
    is_eligible = F.when(F.length("word") >= min_length, F.col("n") >= min_count)
    counts = materialize_as_table(
        occurrences.groupBy("word").agg(F.count("*").alias("n")).filter(is_eligible),
        "word-counts",
    )

    symmetric_pairs = F.array(
        F.struct("word", "near"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near")),
    )
    neighbours = (
        find_one_edit_pairs(counts)
        .select(F.inline(symmetric_pairs))
        .join(counts.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best"),
        )
    )
    form = F.when(F.col("best.near_n") >= dominance * F.col("n"), F.col("best"))
    with_forms = counts.join(neighbours, "word", "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    words = materialize_as_table(with_forms, "word-forms")
    with_roots = words.join(
        _resolve_roots(words.filter(F.isnotnull("form")).select("word", "form")),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def normalize_spellings(
    docs: DataFrame, groups: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each spelling variant in `text` with its `root` from `groups`, the output of `group_spellings`.

    Uppercase and capitalized variants keep their casing, and all other characters are unchanged. Only variant positions
    are shuffled, plus the affected texts if the corrections are too large to broadcast.

    All rows are preserved, including duplicates, as are all other columns regardless of name. Null or empty texts are
    unchanged, long texts are corrected in full, and empty input returns no rows.
    """
    roots = materialize_as_table(
        groups.filter(F.col("word") != F.col("root")).select("word", "root"),
        "spelling-roots",
    )
    tokens = F.regexp_extract_all("text", F.lit(f"[{letters}]+|[^{letters}]+"), 0)
    token_positions = docs.select(document_key(), "text").select(
        "key", F.posexplode(tokens).alias("place", "written")
    )
    candidates = bloom_filter_by_keys(
        token_positions.withColumn("word", _ascii_lower(F.col("written"))),
        roots,
        "word",
    )
    variants = attach(
        materialize_as_table(candidates, "variant-places"),
        roots,
        "word",
        ["key", "place"],
        "inner",
    )
    position = F.col("place")
    root = _match_case(F.col("written"), F.col("root"))
    sorted_corrections = F.sort_array(
        F.collect_set(closed_range(position, position, root.alias("root")))
    )
    corrections = materialize_as_table(
        variants.groupBy("key").agg(sorted_corrections.alias("corrections")),
        "corrections",
    )

    def apply_corrections(doc_tokens: Column) -> Column:
        def concat_gap_and_root(gap: Column, correction: Column) -> Column:
            return F.concat_ws(
                "", F.slice(doc_tokens, gap["start"], gap["length"]), correction["root"]
            )

        doc_corrections = F.col("decisions.corrections")
        return F.array_join(
            F.zip_with(
                find_gaps(doc_corrections, F.size(doc_tokens)),
                doc_corrections,
                concat_gap_and_root,
            ),
            "",
        )

    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    affected_docs = join_documents(
        bloom_filter_by_keys(keyed_docs, corrections, "key").select("row.*"),
        corrections,
    )
    corrected = affected_docs.select(
        F.struct("docs.*")
        .withField("text", bind(tokens, apply_corrections))
        .alias("row")
    )
    return drop_documents(docs, corrections).union(corrected.select("row.*"))


def _match_case(original: Column, root: Column) -> Column:
    upper_root = F.translate(root, ascii_lowercase, ascii_uppercase)
    return (
        F.when(original.rlike("[A-Z]") & ~original.rlike("[a-z]"), upper_root)
        .when(
            original.rlike(r"\A[A-Z]"), F.overlay(root, F.left(upper_root, F.lit(1)), 1)
        )
        .otherwise(root)
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping. Counts increase along each chain, so there are no cycles."""
    roots = forms.toDF("word", "root")
    while True:
        next_hops = materialize_as_table(
            salted_lookup_join(roots, roots.toDF("root", "further"), "root", ["word"]),
            "word-roots",
        )
        if next_hops.filter(F.isnotnull("further")).isEmpty():
            return roots
        roots = next_hops.select("word", F.coalesce("further", "root").alias("root"))
