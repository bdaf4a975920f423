"""Test that queries expressible in plain SQL match their reference SQL run in DuckDB."""

import duckdb
import pytest

from feetrace.definitions import build_query
from feetrace.llm import queries
from tests.compare import to_multiset
from tests.llm.corpus import SCHEMAS, make_edge_case_documents, generate_text

JUNK_HOST_DOCS = [
    (n, generate_text(n, 40 if n % 5 == 0 else 9), "en", "http://WWW.Junk/")
    for n in range(30)
]
REPETITIVE_DOCS = [
    (50 + n, f"{generate_text(n, 9)}\n" * n + generate_text(-n, 60), "en", "loops")
    for n in range(6)
]
PAGES = [
    (page_id, url, html)
    for html in (None, "", "é" * 49, "é" * 50, generate_text(1, 80))
    for page_id, url in [(len(html or "") + 1, "b"), (7, "a"), (7, "a"), (None, None)]
]


@pytest.mark.parametrize("data", ["odd", "sample"])
@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.warc_round_trip])
def test_query_matches_reference_sql(spark, corpus, samples, query, data):
    if data == "odd":
        data_dir = corpus(
            documents=[*make_edge_case_documents(), *JUNK_HOST_DOCS, *REPETITIVE_DOCS],
            pages=PAGES,
        )
    else:
        data_dir = str(samples / "sf0.01")
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(build_query(query.__name__))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())
