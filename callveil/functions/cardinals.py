"""Convert spoken numbers to digits using a language's `Numerals`, e.g. "cuatro mil ochocientos veintiuno" to 4821.

Speech is ambiguous in two ways. A word boundary may or may not end a number: "soixante douze" is 72 or 6012. A comma
or filler word may or may not end a run of numbers: "four, eight, uh two, one". Each ambiguity is resolved both ways for
the whole call, producing at most four interpretations (*readings*) and usually just one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callveil.functions.arrays import (
    bind,
    closed_range,
    find_gaps,
    or_empty,
    running_totals,
    split_into_runs,
)
from callveil.functions.numbers import TAIL
from callveil.numerals import ACCENTED, FILLER_WORDS, UNACCENTED, Numerals

_PAUSE = rf"\A,? (?:(?:{FILLER_WORDS}),? )*+\z"


def build_number_readings(words: Column, numerals: Numerals) -> Column:
    """Return the distinct readings of a call's `words`, longest match first; empty if no number is spelled out.

    A reading has the same schema as `written_words`: each run of numbers becomes one digit token with its trailing
    punctuation, and each token carries the range of indices it covers in `words`. Numbers already in digits join a
    run that contains a spelled-out number. Case, accents and surrounding spaces are ignored.
    """
    trimmed = F.transform(
        words,
        lambda word, i: _make_written_word(
            i, i, F.trim(word["content"]), is_number=False
        ),
    )

    def build_readings(tokens: Column) -> Column:
        text = F.array_join(
            F.transform(
                tokens["content"], lambda word: F.replace(word, F.lit(" "), F.lit("_"))
            ),
            " ",
        )
        normalized = F.translate(F.lower(text), ACCENTED, UNACCENTED)
        parsed = bind(
            normalized,
            lambda s: F.array(
                *(_numbers(s, numerals, longest) for longest in (True, False))
            ),
        )
        readings = F.array_distinct(
            F.flatten(F.transform(F.array_distinct(parsed), _find_candidate_runs))
        )
        return F.transform(
            F.filter(readings, lambda runs: F.size(runs) > 0),
            lambda runs: _replace_runs(tokens, runs),
        )

    return bind(F.filter(trimmed, lambda token: token["content"] != ""), build_readings)


def _make_written_word(
    first: Column, last: Column, content: Column, is_number: bool
) -> Column:
    return closed_range(
        first, last, content.alias("content"), F.lit(is_number).alias("is_number")
    )


def _numbers(text: Column, numerals: Numerals, longest_match: bool) -> Column:
    """Return each number's token range, its `digits` and the text since the previous number (`before`)."""
    pattern = numerals.pattern(longest_match)

    def locate_numbers(phrases: Column, separators: Column) -> Column:
        def build_number(last: Column, i: Column) -> Column:
            phrase = phrases[i]
            is_numeral = phrases[i].rlike("[0-9]")
            digits = F.when(is_numeral, phrase).otherwise(
                _phrase_to_digits(phrase, numerals)
            )
            extra_fields = (
                digits.alias("digits"),
                separators[i].alias("before"),
                (~is_numeral).alias("in_words"),
            )
            return closed_range(last - _count_spaces(phrase), last, *extra_fields)

        index_deltas = F.transform(
            phrases,
            lambda phrase, i: _count_spaces(separators[i]) + _count_spaces(phrase),
        )
        return F.transform(running_totals(index_deltas), build_number)

    def split_and_locate(phrases: Column) -> Column:
        return bind(
            F.when(F.size(phrases) > 0, F.split(text, pattern)),
            lambda seps: locate_numbers(phrases, seps),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate)


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _phrase_to_digits(phrase: Column, numerals: Numerals) -> Column:
    """Convert a number phrase to digits. Values are summed in any order; 100 and 1000 multiply the preceding value."""
    values = numerals.values
    repeat_words = numerals.repeats.split()
    stripped = F.regexp_replace(phrase, "|".join(["[ -]", *repeat_words]), "")
    parts = F.regexp_extract_all(stripped, F.lit("|".join(values)), 0)
    value_by_word = F.str_to_map(
        F.lit(",".join(f"{word}:{value}" for word, value in values.items()))
    )

    def accumulate(acc: Column, value: Column) -> Column:
        return (
            F.when(value == 1000, F.greatest(acc, F.lit(1)) * 1000)
            .when(value == 100, acc - acc % 100 + F.greatest(acc % 100, F.lit(1)) * 100)
            .otherwise(acc + value)
        )

    number = F.aggregate(
        F.transform(parts, lambda part: value_by_word[part].cast("int")),
        F.lit(0),
        accumulate,
    )
    is_double, is_triple = (phrase.rlike(rf"\A(?:{word})") for word in repeat_words)
    return F.repeat(
        number.cast("string"), F.when(is_double, 2).when(is_triple, 3).otherwise(1)
    )


def _find_candidate_runs(numbers: Column) -> Column:
    """Return two groupings of the numbers into maximal runs: one that splits at pauses and one that does not."""

    def merge_run(run: Column) -> Column:
        return closed_range(
            run[0]["first"],
            F.array_max(run["last"]),
            F.array_join(run["digits"], "").alias("digits"),
        )

    def merge_spelled(runs: Column) -> Column:
        return F.transform(
            F.filter(runs, lambda run: F.array_contains(run["in_words"], True)),
            merge_run,
        )

    contiguous = split_into_runs(numbers, lambda _, n: n["before"] == " ")
    return F.array(
        merge_spelled(contiguous),
        merge_spelled(split_into_runs(numbers, lambda _, n: n["before"].rlike(_PAUSE))),
    )


def _replace_runs(tokens: Column, runs: Column) -> Column:
    def concat_gap_and_run(gap: Column, run: Column) -> Column:
        first = tokens[run["first"]]
        last = tokens[run["last"]]
        suffix = F.substr(
            last["content"], F.length(F.rtrim(last["content"], F.lit(TAIL))) + 1
        )
        number = _make_written_word(
            first["first"],
            last["last"],
            F.concat(run["digits"], suffix),
            is_number=True,
        )
        gap_tokens = F.slice(tokens, gap["start"], gap["length"])
        return F.concat(gap_tokens, or_empty(F.when(run.isNotNull(), F.array(number))))

    return F.flatten(
        F.zip_with(find_gaps(runs, F.size(tokens)), runs, concat_gap_and_run)
    )
