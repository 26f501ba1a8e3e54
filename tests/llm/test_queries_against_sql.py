"""Test that queries match their reference SQL, run in DuckDB on the sample tables."""

import duckdb
import pytest

from tests.support.compare import assert_rows
from twotrack.llm import queries


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL, id="warc"),
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="jaccard",
        ),
        pytest.param(
            queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL, id="lines"
        ),
        pytest.param(
            queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, id="search"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    actual = query(spark, sample_dir("sf0.01")).toArrow()
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{sample_dir('sf0.01')}/{table}.parquet").create_view(
                table
            )
        expected = conn.sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)
