"""Test that queries expressible in plain SQL match their SQL definitions run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermill.llm import queries
from covermill.plans.definitions import build_sql_definition
from tests.support import assert_same, data_folder


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the sample documents, plus synthetic embeddings similar enough to form graph edges."""
    path = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{data_folder('sf0.01')}/documents.parquet")
    pq.write_table(docs, path / "documents.parquet")
    vectors = [
        *np.random.default_rng(1).normal(size=(200, 6)).tolist(),
        None,
        [0.0] * 6,
    ]
    embeddings = {
        "vec_id": range(202),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), path / "embeddings.parquet")
    return path


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.embedding_components,
        queries.strongest_collocations,
    ],
)
def test_query_matches_sql_definition(spark, folder, query):
    with duckdb.connect() as connection:
        for file in folder.iterdir():
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        expected = connection.sql(build_sql_definition(query.__name__)).to_arrow_table()
    assert_same(query(spark, str(folder)), expected)
