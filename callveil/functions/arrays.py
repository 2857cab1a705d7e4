"""Array expressions that operate within a single row, such as one call or one transcript.

A *range* is a struct whose leading fields are `first` and `last`, both inclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that selecting it evaluates it only once per row.

    The optimizer inlines a regular column's expression into every filter on it, which would parse a document
    or run the rules several times. It does not inline through a generator.
    """
    return F.explode(F.array(value))


def or_empty(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def array_sum(numbers: Column) -> Column:
    """Sum the non-null integers in an array, returning 0 if there are none."""
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0))
    )


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Uses a Hillis-Steele scan: each pass adds the partial sum at twice the previous offset. Appending to an accumulator
    array instead would copy it for every element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return bind(numbers, scan)


def sorted_distinct(values: Column) -> Column:
    """Return the distinct non-null values of an array in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact(values)))


def group_by_field(entries: Column, field: str) -> Column:
    """Group an array of structs into one array per value of `field`, which must be low-cardinality and non-null."""

    def build_groups(array: Column) -> Column:
        keys = F.array_distinct(array[field])
        return F.transform(
            keys, lambda key: F.filter(array, lambda entry: entry[field] == key)
        )

    return bind(entries, build_groups)


def _split_array(values: Column, starts_run: Callable[[Column], Column]) -> Column:
    """Split an array bound with `bind` at each index where `starts_run` is true. Index 0 always starts a slice."""
    start_indices = F.filter(
        F.transform(values, lambda _, index: index), lambda i: (i == 0) | starts_run(i)
    )

    def build_slices(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.slice(
                values,
                start + 1,
                F.coalesce(F.get(starts, i + 1), F.size(values)) - start,
            ),
        )

    return bind(start_indices, build_slices)


def split_into_runs(
    values: Column, same_run: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into maximal runs in which `same_run(previous, current)` holds for each adjacent pair."""
    return bind(
        values,
        lambda array: _split_array(
            array, lambda i: ~same_run(F.get(array, i - 1), F.get(array, i))
        ),
    )


def overlapping_groups(ranges: Column) -> Column:
    """Group transitively overlapping ranges. Both the groups and their members are sorted.

    With starts and ends sorted independently, a group ends exactly where the next start is greater than
    the previous end, so no running state is needed.
    """

    def build_groups(sorted_ranges: Column) -> Column:
        return bind(
            F.sort_array(sorted_ranges["last"]),
            lambda ends: _split_array(
                sorted_ranges,
                lambda i: F.get(sorted_ranges, i)["first"] > F.get(ends, i - 1),
            ),
        )

    return bind(F.sort_array(ranges), build_groups)


def closed_range(first: Column, last: Column, *extra_fields: Column) -> Column:
    """Build an inclusive range struct with optional extra named fields."""
    return F.struct(first.alias("first"), last.alias("last"), *extra_fields)


def extent(group: Column) -> Column:
    """Return the range spanned by one group from `overlapping_groups`."""
    return closed_range(group[0]["first"], F.array_max(group["last"]))


def merge_ranges(ranges: Column) -> Column:
    """Merge overlapping ranges into sorted, disjoint ranges."""
    return F.transform(overlapping_groups(ranges), extent)


def find_gaps(disjoint_ranges: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint ranges over positions 0 to `length` - 1.

    For n ranges there are n + 1 gaps. Each is a `(start, length)` struct with a 1-based `start`, as expected by
    `slice` and `substring`.
    """
    return F.zip_with(
        F.array_prepend(disjoint_ranges["last"], -1),
        F.array_append(disjoint_ranges["first"], length),
        lambda left, right: F.struct(
            (left + 2).alias("start"), (right - left - 1).alias("length")
        ),
    )
