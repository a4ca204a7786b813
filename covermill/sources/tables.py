"""Input table readers with schema enforcement."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from covermill.errors import MissingInputError
from covermill.functions.columns import quoted
from covermill.schemas import TABLES, Schema, require_columns
from covermill.sources.files import VISIBLE_FILES_GLOB, Folder, escape_glob
from covermill.sources.stored import StoredTable

_CATALOG_PREFIX = "catalog:"


def enforce_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Cast columns to the types declared in `schema`, and fail if any are missing.

    Undeclared columns pass through unchanged. Apply this to external sources, such as JDBC tables,
    before passing them to the operators.
    """
    actual_types = dict(df.dtypes)
    require_columns(actual_types, schema, source)
    casts = {
        name: df[quoted(name)].cast(dtype)
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read an input table with its declared schema and an optional projection and filter.

    Reads `<data_dir>/<name>.parquet` (a file or folder), falling back to the table published by a
    load job at `<data_dir>/<name>`. A `data_dir` such as "catalog:motor" names a database instead.

    The source is validated against the schema instead of passing the schema to the reader, because
    the Parquet reader would silently fill missing columns with nulls.
    """
    df = _open(spark, str(data_dir), name)
    if where is not None:
        df = df.where(where)
    return df if columns is None else df.select(*columns)


def _open(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if data_dir.startswith(_CATALOG_PREFIX):
        table = f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"
        return enforce_schema(spark.read.table(table), TABLES[name], table)
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).exists():
        return enforce_schema(spark.read.parquet(escape_glob(path)), TABLES[name], path)
    stored_table = StoredTable(spark, f"{data_dir}/{name}")
    if not stored_table.exists():
        raise MissingInputError(f"Input table not found: {path}")
    return stored_table.read()


class ParquetInbox(Mapping[str, DataFrame]):
    """A lazily loaded mapping of the Parquet files or folders under a path, sorted by name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._names = Folder(spark, path).names(VISIBLE_FILES_GLOB)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._spark.read.parquet(escape_glob(f"{self._path}/{name}"))

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
