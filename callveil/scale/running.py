"""Running aggregates over groups of any size.

A window function sends each group to one task. Here the rows are range-partitioned by group *and* sort order, so
a large group is split into consecutive, evenly sized segments. A running value is then the window aggregate over
the row's own segment, combined with a carry value that aggregates the group's preceding segments in scan order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callveil.session import materialize

_SEGMENT = "_segment"


@dataclass(frozen=True)
class Ordering:
    """Running aggregates over rows grouped by the non-null column `group` and sorted by `order`.

    Call `arrange` once, then any of the running aggregates on its result.
    """

    group: str
    order: Sequence[str]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` into segments. Boundaries are sampled, so materialize the result to keep them stable."""
        partitioned = df.repartitionByRange(self.group, *self.order)
        return materialize(partitioned.withColumn(_SEGMENT, F.spark_partition_id()))

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
        return self._scan(df, value, output_col, F.sum, _null_safe_add, F.asc)

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum `value` over the group's preceding rows, or null if there are none."""
        return self._scan(df, value, output_col, F.max, F.greatest, F.asc)

    def min_after(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the minimum `value` over the group's following rows, or null if there are none."""
        return self._scan(df, value, output_col, F.min, F.least, F.desc)

    def mark_middle(self, df: DataFrame, weight: Column, output_col: str) -> DataFrame:
        """Flag the weighted median rows of each group, where each row represents `weight` equal values."""
        with_suffix_sum = self._scan(
            df, weight, "_after", F.sum, _null_safe_add, F.desc
        )
        imbalance = F.abs(F.col("_before") - F.col("_after"))
        is_median = (weight > 0) & (imbalance <= weight)
        return self.sum_before(with_suffix_sum, weight, "_before").select(
            *df.columns, is_median.alias(output_col)
        )

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        # At most one group spans each boundary, so there are fewer carries than partitions and broadcasting is safe.
        segment_cols = [self.group, _SEGMENT]
        carries = (
            df.groupBy(*segment_cols)
            .agg(aggregate(value).alias("_whole"))
            .select(
                *segment_cols,
                aggregate(F.col("_whole"))
                .over(preceding_window([self.group], [_SEGMENT]))
                .alias("_carry")
            )
            .filter(F.col("_carry").isNotNull())
        )
        return (
            df.withColumn(
                output_col,
                aggregate(value).over(preceding_window(segment_cols, self.order)),
            )
            .join(F.broadcast(carries), segment_cols, "left")
            .select(
                *df.columns,
                combine(F.col(output_col), F.col("_carry")).alias(output_col)
            )
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def top_n_per_group(
    df: DataFrame, group_col: str, order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1 in the `place` column.

    Spark applies a row number limit to each partition before the shuffle, so a large group does not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
