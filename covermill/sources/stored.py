"""Versioned output tables and reports that support overwrite, append and upsert."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from threading import RLock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import quoted
from covermill.operators.joins import lookup_join
from covermill.operators.reshape import create_literal_df
from covermill.schemas import to_ddl
from covermill.sources.delimited import CSV_OPTIONS, write_csv
from covermill.sources.files import escape_glob
from covermill.sources.versions import VERSION_COLUMN, Manifest, VersionStore

# Parquet skips data at the page level, so use small pages for tables that are read by key.
_PAGE_ROWS = 100
# Batches with more keys than this use a min/max range filter instead of IN lists.
_MAX_IN_LIST_KEYS = 1000
# Spark pushes IN lists up to this size down to Parquet value by value, and longer ones as a range.
_KEYS_PER_LIST = 10
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet's default buffer sizes for each open file: one row group, plus one page per column.
_ROW_GROUP_BYTES, _PAGE_BYTES = 128 * 2**20, 2**20
_SESSION_CONF_LOCK = RLock()


class StoredTable:
    """A versioned Parquet or CSV table with atomic writes.

    Each write adds a new folder and never modifies existing ones. Writing a `batch` that has
    already been applied is a no-op, which makes restarts and replayed micro-batches idempotent.
    The options apply only to writes; readers need only the path.

    Each write is sorted by `cluster_by` (default: `key`) so that `read_around` can skip data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        csv: bool = False,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.versions = VersionStore(spark, path)
        self._spark = spark
        sort_columns = list(cluster_by or key)
        self._layout = Manifest(
            [], {}, list(key), csv, None, sort_columns, list(partition_by)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.exists()

    def has(self, batch: str | None) -> bool:
        """Return whether the named batch has been applied."""
        return self.versions.has(batch)

    def paths(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        return [self.versions.path(folder) for folder in self._folders()]

    def partitions(self) -> set:
        """Return the partition values written by `replace_partitions`, as strings or string tuples."""
        return set(map(_parse_partition_value, self._folders()))

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        return self._read(self.versions.current(), F.lit(True))

    def read_around(self, batch: DataFrame) -> DataFrame:
        """Read a superset of the current rows that match `batch` on the `cluster_by` columns.

        The batch's values for the first clustering column become a filter that Spark pushes down
        to the sorted files. Join the result to the batch to get exact matches.
        """
        manifest = self.versions.current()
        if not manifest.cluster_by:
            return self.read()
        return self._read(
            manifest, _build_pruning_filter(batch, F.col(manifest.cluster_by[0]))
        )

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        check: Callable[[], object] | None = None,
    ) -> StoredTable:
        """Overwrite the table with `df`, unless `check` raises after the files are written."""
        if not self.has(batch):
            self._add(df, self._layout, batch, check)
        return self

    def append(self, df: DataFrame, batch: str | None = None) -> StoredTable:
        """Append `df` using the table's existing layout."""
        if not self.has(batch):
            self._add(
                df, self.versions.current() if self.exists() else self._layout, batch
            )
        return self

    def upsert(self, df: DataFrame, batch: str | None = None) -> StoredTable:
        """Replace all rows for each key in `df`, writing only the new rows (merge-on-read)."""
        if not self._layout.key:
            raise ValueError("An upsert needs the table's key")
        return self.append(df, batch)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object]
    ) -> StoredTable:
        """Overwrite the partitions listed in `values` or present in `df`.

        Use tuples for multiple partition columns. A listed partition with no rows in `df` becomes
        empty. Other partitions are unchanged.
        """
        self._swap(df, self._layout, {_to_partition_string(value) for value in values})
        return self

    def compact(self) -> StoredTable:
        """Rewrite the current rows so that readers no longer open one folder per batch."""
        manifest = replace(self.versions.current(), folders=[], batch=None)
        if any("/" in folder for folder in self._folders()):
            self._swap(self.read(), manifest, self.partitions())
        else:
            self._add(self.read(), manifest)
        return self

    def _folders(self) -> list[str]:
        return self.versions.current().folders if self.exists() else []

    def _add(
        self,
        df: DataFrame,
        base_manifest: Manifest,
        batch: str | None = None,
        check: Callable[[], object] | None = None,
    ) -> None:
        """Write `df` to a new folder and publish `base_manifest` with that folder appended."""
        folder = self._write(df, base_manifest)
        if check:
            check()
        folders = [*base_manifest.folders, folder]
        schema = dict(df.dtypes)
        self.versions.publish(
            folder, replace(base_manifest, folders=folders, schema=schema, batch=batch)
        )

    def _swap(self, df: DataFrame, layout: Manifest, replaced_partitions: set) -> None:
        folder = self._write(df, layout)
        new_folders = [folder]
        for column in layout.partition_by:
            new_folders = [
                f"{parent}/{name}"
                for parent in new_folders
                for name in self.versions.root.names(
                    f"{escape_glob(parent)}/{column}=*"
                )
            ]
        replaced_partitions = replaced_partitions | set(
            map(_parse_partition_value, new_folders)
        )
        retained_folders = [
            path
            for path in self._folders()
            if _parse_partition_value(path) not in replaced_partitions
        ]
        manifest = replace(
            layout, folders=retained_folders + new_folders, schema=dict(df.dtypes)
        )
        self.versions.publish(folder, manifest)

    def _write(self, df: DataFrame, layout: Manifest) -> str:
        folder = self.versions.next_folder()
        path = self.versions.path(folder)
        partition_by = layout.partition_by
        if layout.csv:
            write_csv(df, path, partition_by=partition_by)
        elif layout.cluster_by:
            # Salt with a hash of the whole row so that a hot key can be split across partitions.
            sort_columns = [*partition_by, *layout.cluster_by]
            salt = F.xxhash64(*map(quoted, df.columns))
            sorted_df = df.repartitionByRange(*sort_columns, salt).sortWithinPartitions(
                *sort_columns
            )
            writer = sorted_df.write.partitionBy(*partition_by)
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
        else:
            df.write.partitionBy(*partition_by).parquet(path)
        return folder

    def _read(self, manifest: Manifest, predicate: Column) -> DataFrame:
        """Read rows matching `predicate`. Keyed tables return only the latest write of each key."""
        key = manifest.key
        base_folders = manifest.folders[:1]
        update_folders = manifest.folders[1:]
        if key and update_folders:
            base_df, updates_df = (
                self._scan(manifest, folders).where(predicate)
                for folders in (base_folders, update_folders)
            )
            latest_versions_df = updates_df.groupBy(*key).agg(
                F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
            )
            if len(update_folders) > 1:
                updates_df = lookup_join(
                    updates_df,
                    latest_versions_df,
                    latest_versions_df.columns,
                    "left_semi",
                    match_nulls=True,
                )
            unchanged_df = lookup_join(
                base_df,
                latest_versions_df.select(*key),
                key,
                "left_anti",
                match_nulls=True,
            )
            df = unchanged_df.unionByName(updates_df)
        else:
            df = self._scan(manifest, manifest.folders).where(predicate)
        return df.selectExpr(*map(quoted, manifest.schema))

    def _scan(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        ddl = to_ddl({**manifest.schema, VERSION_COLUMN: "int"})
        if not folders:
            return create_literal_df(self._spark, [], ddl)
        reader = self._spark.read.schema(ddl).option(
            "basePath", self.versions.root.path
        )
        paths = [escape_glob(self.versions.path(folder)) for folder in folders]
        if manifest.csv:
            # Use a random null marker so that only unquoted empty fields are null and "" is kept.
            return reader.options(
                **CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
            ).csv(paths)
        return reader.parquet(*paths)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[], object] | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the stored data.

    `check` runs between writing and publishing. If it raises, the previous version stays current.
    """
    table = StoredTable(df.sparkSession, path, partition_by=partition_by)
    return table.replace(df, check=check).read()


def write_report_set(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `write_table`, but write CSV with a header, one folder per `partition_by` value."""
    return (
        StoredTable(df.sparkSession, path, partition_by=partition_by, csv=True)
        .replace(df)
        .read()
    )


def write_table_and_report(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a large result as Parquet in `tables/<name>`, and export it as CSV in `<name>`.

    Returns the Parquet table so that later steps read typed columns instead of parsing the export.
    """
    table_df = write_table(df, f"{output_dir}/tables/{name}")
    StoredTable(
        df.sparkSession, f"{output_dir}/{name}", partition_by=partition_by, csv=True
    ).replace(table_df)
    return table_df


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task write up to `count` partitions concurrently instead of sorting its rows.

    The open files split one default row group buffer between them and use smaller pages and
    dictionaries, so task memory doesn't grow with the row count. Spark has no per-write option for
    this, so the settings apply to all writes in the session until the context exits.
    """
    row_group_bytes = _ROW_GROUP_BYTES // count
    page_bytes = min(row_group_bytes // 16, _PAGE_BYTES)
    settings = {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": count + 1,
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.dictionary.page.size": page_bytes,
    }
    with _SESSION_CONF_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _build_pruning_filter(batch: DataFrame, column: Column) -> Column:
    """Build a pushdown filter that matches a superset of the batch's values for `column`."""
    values = [
        value
        for (value,) in batch.select(column).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(values) > _MAX_IN_LIST_KEYS:
        return column.isNull() | column.between(
            *batch.agg(F.min(column), F.max(column)).first()
        )
    non_null = [value for value in values if value is not None]
    chunks = (
        non_null[i : i + _KEYS_PER_LIST]
        for i in range(0, len(non_null), _KEYS_PER_LIST)
    )
    return reduce(
        operator.or_, map(column.isin, chunks), column.isNull() & F.lit(None in values)
    )


def _parse_partition_value(folder: str) -> object:
    names = [unquote(part.partition("=")[2]) for part in folder.split("/")[1:]]
    values = tuple(None if name == _NULL_PARTITION else name for name in names)
    return values[0] if len(values) == 1 else values


def _to_partition_string(value: object) -> object:
    if isinstance(value, tuple):
        return tuple(map(_to_partition_string, value))
    return None if value in (None, "") else str(value)
