"""Atomically published sets of bucketed tables that Spark can join on their key without a shuffle.

These are native Spark bucketed tables. Spark stores bucketing metadata in the catalog rather than
in the data files, so the manifest records it and each table is registered only while it is being
written or opened. The tables are external, so dropping one does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import quoted
from covermill.sources.versions import Manifest, VersionStore
from covermill.workspace import run_concurrently

# Table locations can't be escaped, so this option is used to disable glob expansion.
_GLOB_PATHS_OPTION = "__globPaths__"


def write_table_set(
    tables: Mapping[str, DataFrame],
    path: str,
    key: str,
    num_buckets: int | None = None,
    subtables: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
) -> None:
    """Atomically publish named Parquet tables, all bucketed and sorted by `key`.

    `num_buckets` applies to every table and defaults to the first table's partition count.

    An entry named in `subtables` is a union of several tables that share one scan and one shuffle.
    It has a discriminator column with the same name as the entry, and `subtables` lists the columns
    of each table. Each subtable is written to its own folder.
    """
    subtables = subtables or {}
    first_df = next(iter(tables.values()))
    spark = first_df.sparkSession
    versions = VersionStore(first_df.sparkSession, path)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = num_buckets or min(
        max(first_df.rdd.getNumPartitions(), 1), max_buckets
    )
    folder = versions.next_folder()

    def write_bucketed_table(name: str) -> None:
        if name in subtables:
            repartitioned_df = _repartition_by_table_and_bucket(
                tables[name], name, list(subtables[name]), key, num_buckets
            )
            writer = repartitioned_df.write.partitionBy(name)
        else:
            writer = tables[name].repartition(num_buckets, key).write
        writer = writer.bucketBy(num_buckets, key).sortBy(key)
        with _temporary_table_name(spark) as temp_table:
            location = versions.root.qualified(f"{folder}/{name}")
            writer.saveAsTable(
                temp_table, "parquet", path=location, **{_GLOB_PATHS_OPTION: "false"}
            )

    run_concurrently(spark, *(partial(write_bucketed_table, name) for name in tables))
    folders, schemas = [], {}
    for name, df in tables.items():
        for table, columns in subtables.get(name, {name: df.columns}).items():
            folders.append(
                f"{folder}/{name}" + (f"/{name}={table}" if name in subtables else "")
            )
            schemas[table] = (
                df.select(*map(quoted, columns)).schema.toNullable().toDDL()
            )
            # Spark does not create a folder for an empty partition.
            versions.root.create_folder(folders[-1])
    versions.publish(
        folder, Manifest(folders, schemas, cluster_by=[key], buckets=num_buckets)
    )


def read_table_set(
    spark: SparkSession, path: str, previous: bool = False
) -> dict[str, DataFrame]:
    """Read the latest (or `previous`) version of the tables published by `write_table_set`."""
    versions = VersionStore(spark, path)
    manifest = versions.previous() if previous else versions.current()
    key = quoted(*manifest.cluster_by)

    def read_bucketed_table(ddl: str, folder: str) -> DataFrame:
        location = (
            versions.root.qualified(folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table_name(spark) as temp_table:
            spark.sql(f"""
                CREATE TABLE {temp_table} ({ddl}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} 'false')
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {manifest.buckets} BUCKETS
                LOCATION '{location}'
            """)
            return spark.table(temp_table)

    table_specs = zip(manifest.schema.items(), manifest.folders, strict=True)
    return {
        name: read_bucketed_table(ddl, folder) for (name, ddl), folder in table_specs
    }


def _repartition_by_table_and_bucket(
    df: DataFrame, table_column: str, table_names: list[str], key: str, num_buckets: int
) -> DataFrame:
    """Create one partition per (subtable, bucket) pair so that each task sorts only one of them."""
    table_index = F.array_position(F.lit(table_names), F.col(table_column)) - 1
    partition_id = table_index * num_buckets + F.pmod(F.hash(key), num_buckets)
    return df.repartitionById(len(table_names) * num_buckets, partition_id.cast("int"))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name in the session catalog and drop the table on exit."""
    name = f"spark_catalog.default.covermill_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
