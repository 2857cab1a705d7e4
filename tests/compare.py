"""Compare results with each other and with DuckDB."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from callveil.schemas import TABLES


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _hashable(value):
    if isinstance(value, float):
        # The epsilon moves short decimals off rounding boundaries, where floating-point error could flip the result.
        return round(value + 1.7e-11, 8)
    if isinstance(value, dict):
        return tuple((name, _hashable(field)) for name, field in value.items())
    return tuple(map(_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order. Each side is a DataFrame or an Arrow table."""
    actual, expected = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_hashable, side.to_pylist())) for side in (actual, expected)
    )
    surplus = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:2]}\n{len(missing)} missing: {missing[:2]}"


def rows(df, *columns) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def files_in(folder) -> dict[str, bytes]:
    """Return the contents of every file under an `ObjectFolder`, keyed by relative path."""
    root = Path(folder.root.removeprefix("file://"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def reference_edit_distance(source, target) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
