"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

from collections import Counter

import duckdb

from feetrace.sources.schemas import SCHEMAS


def run_sql(folder, query):
    """Run a DuckDB query over the source tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(folder, query):
    """Return the result of `run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to a precision both engines agree on."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def values(df, *columns):
    """Collect `columns` as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_matches_sql(df, folder, query):
    """Assert that `df` has the same columns and rows as a DuckDB query, ignoring row order."""
    expected = run_sql(folder, query)
    assert df.columns == expected.column_names
    actual_rows = to_multiset(df.collect())
    expected_rows = to_multiset(row.values() for row in expected.to_pylist())
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
