"""Helpers for writing input files and comparing tables regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

NAN = float("nan")


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def sorted_rows(table: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted by value."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, rows), key=_sort_key)


def _is_same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), (row, expected_row)


def write_files(root: Path, files: dict[str, str]) -> Path:
    """Write files under ``root`` from a mapping of relative path to content."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return root


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(sql)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    result = run_sql(data_dir, sql)
    assert actual_df.columns == [column[0] for column in result.description]
    assert_rows(actual_df, result.fetchall())


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def area_under_roc(scores_df: DataFrame) -> float:
    """Compute ROC AUC: the probability that a churned customer scores above an active one."""
    scores_pdf = scores_df.select("is_churned", "churn_probability").toPandas()
    ranks = scores_pdf.churn_probability.rank()[scores_pdf.is_churned == 1]
    n_churned = len(ranks)
    n_active = len(scores_pdf) - len(ranks)
    return (ranks.sum() - n_churned * (n_churned + 1) / 2) / (n_churned * n_active)
