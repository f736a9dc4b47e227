"""Test helpers for comparing results and inspecting query plans and output directories."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from duebell.sources.schemas import ALL_SCHEMAS


def sample_source(name: str) -> str:
    """One of the sample sources. Without ``TEST_DATA_DIR`` the test that asks is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample sources")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb(sql: str, source_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in ALL_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def row_counts(data: DataFrame | pa.Table) -> Counter:
    """Return a Counter of row tuples for order-independent comparison."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str | Path) -> int:
    """Assert that the schema and rows match the DuckDB result, and return the row count."""
    expected = run_duckdb(sql, source_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert row_counts(df) == row_counts(expected)
    return expected.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows that each of its shuffles wrote."""
    df.collect()
    records_written = {}
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return list(records_written.values())


def read_feed_text(path: Path) -> str:
    """Read a feed stored as either a single file or a directory of part files."""
    part_files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return b"".join(part_file.read_bytes() for part_file in part_files).decode()


def published(output: Path) -> dict[str, str]:
    """Return the contents of all files published to the vendor, keyed by relative path."""
    directories = ("Holds", "Overdue", "Renew", "text_patrons", "voice_patrons")
    files = [file for name in directories for file in (output / name).glob("*")]
    return {str(file.relative_to(output)): read_feed_text(file) for file in files}


def list_file_names(directory: Path) -> list[str]:
    return sorted(child.name for child in directory.glob("*"))
