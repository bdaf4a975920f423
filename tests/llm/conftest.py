"""Fixtures that build operator inputs from test rows."""

import pytest

from tests.llm.corpus import to_arrow, with_clashing_columns, write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes rows as corpus tables and returns their folder."""
    return lambda **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a factory for a table's DataFrame, with clashing columns and up to three partitions."""
    return lambda table_name, rows: spark.createDataFrame(
        with_clashing_columns(to_arrow(table_name, rows))
    ).coalesce(3)
