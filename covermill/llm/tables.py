"""Schemas and reader for the input tables of a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermill.sources.files import escape_glob
from covermill.sources.tables import enforce_schema

CORPUS_TABLES = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`. Declared columns must exist; others pass through."""
    path = f"{data_dir}/{table_name}.parquet"
    return enforce_schema(
        spark.read.parquet(escape_glob(path)), CORPUS_TABLES[table_name], path
    )
