"""Helpers for comparing Spark's results with DuckDB's and with plain Python values."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb

from tabseries.sources.tables import SCHEMAS

# Disable auto-broadcast and AQE partition coalescing so that small tables exercise the
# large-table code paths: materialized intermediates, salted joins and many partitions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, in any order, within float tolerance."""
    actual, expected = collect_sorted_rows(df), _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _rows_match(a, e)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {df.columns} differ; (actual, expected): {mismatches[:3]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns, types and rows as a DuckDB query result."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (row[0], _DUCKDB_TYPES.get(row[1], row[1].lower())) for row in duckdb_schema
    ]
    assert_rows(df, connection.execute(sql).fetchall())


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def assert_survives_executor_loss(df, expected):
    """Assert that `df` has the expected rows both before and after a simulated executor loss."""
    assert_rows(df, expected)
    simulate_executor_loss(df.sparkSession)
    assert_rows(df, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def count_scanned_rows(df):
    """Run the query and count the rows output by its file scans, before any filter."""

    def sum_scan_rows(node):
        children = node.children()
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            return node.longMetric("numOutputRows").value()
        return sum(sum_scan_rows(children.apply(i)) for i in range(children.size()))

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_scan_rows(replanned_df._jdf.queryExecution().executedPlan())


def _sort_rows(rows):
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row):
        exact_values = [
            "float" if isinstance(value, float) else str(value) for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _rows_match(actual, expected):
    return all(_values_match(a, e) for a, e in zip(actual, expected, strict=True))


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-12)
    return actual == expected
