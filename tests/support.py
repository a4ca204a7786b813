"""Test helpers for building small tables, comparing results and inspecting query plans."""

from __future__ import annotations

import csv
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covermill.schemas import TABLES, to_ddl
from covermill.sources.stored import StoredTable
from covermill.sources.versions import VersionStore

Record = Mapping[str, Any]


def data_folder(dataset_name: str) -> str:
    """Return the path of a dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return f"{os.environ['TEST_DATA_DIR']}/{dataset_name}"


def make_arrow_table(table_name: str, records: Sequence[Record]) -> pa.Table:
    """Build an Arrow input table from partial records.

    The first column defaults to the 1-based row number. Dates and timestamps may be given
    as ISO strings, and decimals as strings or plain numbers.
    """
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
    key_field = schema[0]
    rows = []
    for number, record in enumerate(records, 1):
        assert set(record) <= set(schema.names), set(record) - set(schema.names)
        keyed_record = {
            key_field.name: str(number) if key_field.type == pa.string() else number,
            **record,
        }
        rows.append(
            {
                field.name: _coerce_value(keyed_record.get(field.name), field.type)
                for field in schema
            }
        )
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, table_name: str, *records: Record) -> DataFrame:
    """Build a DataFrame from partial records using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records),
        StructType.fromDDL(to_ddl(TABLES[table_name])),
    )


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for table_name in TABLES:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def add_file(
    data_dir: Path, table_name: str, records: Sequence[Record] | pa.Table
) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(table_name, records)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    return sorted(
        zip(*(column.to_pylist() for column in result.columns), strict=True),
        key=_row_sort_key,
    )


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a DataFrame into a dict mapping `key_col` to `value_col`."""
    return dict(collect_sorted_rows(df, key_col, value_col))


def assert_same(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles with a 1e-9 tolerance.

    Column names must also match, unless `expected` is a list of tuples.
    """
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not _is_close(a, b)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"
    assert len(actual_rows) == len(expected_rows)


def closest_pairs(
    queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[list[tuple[float, int]]]:
    """Yield each query's `k` nearest (distance, id) pairs using brute-force search."""
    for query in queries:
        distances = np.linalg.norm(candidates - query, axis=1).round(6)
        yield [(distances[row], ids[row]) for row in np.lexsort((ids, distances))[:k]]


def read_published_csv(spark: SparkSession, path: Path) -> list[dict[str, str]]:
    """Read a job's current CSV output as an external consumer would, including partition columns."""
    records = []
    for data_dir in map(Path, StoredTable(spark, str(path)).paths()):
        for file in sorted(data_dir.rglob("*.csv")):
            partition_values = dict(
                part.split("=") for part in file.relative_to(data_dir).parts[:-1]
            )
            with file.open(encoding="utf-8", newline="") as csv_file:
                records += [
                    {**partition_values, **record}
                    for record in csv.DictReader(csv_file)
                ]
    return records


@contextmanager
def stopping_at_write(number: int) -> Iterator[None]:
    """Inject and expect a failure on the nth write, after its files exist but before publishing."""
    original_publish = VersionStore.publish
    write_counter = count(1)

    def publish_or_fail(*args: Any) -> None:
        if next(write_counter) == number:
            raise OSError("stopped by the test")
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionStore, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_cases_concurrently(
    function: Callable[..., Any], cases: Iterable[tuple]
) -> dict[tuple, Future]:
    """Run the cases in a thread pool and return completed futures keyed by their arguments.

    Running small queries sequentially would leave most cores idle.
    """
    with ThreadPoolExecutor(min(os.cpu_count() or 1, 6)) as pool:
        return {case: pool.submit(function, *case) for case in cases}


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_last_plan(spark: SparkSession) -> str:
    """Return the physical plan of the session's most recent query or write."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def capture_scans(spark: SparkSession) -> AbstractContextManager[list[tuple[str, int]]]:
    """Capture (description, row count) for each file scan in the block, available on exit."""
    return plan_steps(spark, ("Scan parquet", "Scan csv"))


def capture_broadcasts(
    spark: SparkSession,
) -> AbstractContextManager[list[tuple[str, int]]]:
    """Capture (description, row count) for each broadcast in the block, available on exit."""
    return plan_steps(spark, ("BroadcastExchange",))


def capture_shuffles(
    spark: SparkSession,
) -> AbstractContextManager[list[tuple[str, int]]]:
    """Capture (description, row count) for each shuffle in the block, available on exit."""
    return plan_steps(spark, ("Exchange",), "shuffle records written")


@contextmanager
def plan_steps(
    spark: SparkSession, kinds: tuple[str, ...], metric: str = "number of output rows"
) -> Iterator[list[tuple[str, int]]]:
    """Capture (description, metric value) for matching plan nodes executed in the block.

    A node matches if its name starts with one of `kinds`. The yielded list is populated on exit.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    captured_nodes = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_execution_id = get_next_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_nodes
    for execution_id in range(first_execution_id, get_next_execution_id()):
        metrics_text = status_store.executionMetrics(execution_id).toString()
        metric_values = dict(re.findall(r"(\d+) -> ([\d,]+)", metrics_text))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(kinds):
                accumulator_id = re.search(
                    rf"{metric},(\d+)", node.metrics().toString()
                )[1]
                if accumulator_id in metric_values:
                    captured_nodes.append(
                        (
                            node.desc(),
                            int(metric_values[accumulator_id].replace(",", "")),
                        )
                    )


def count_scanned_rows(scans: list[tuple[str, int]], dir_name: str) -> int:
    """Sum the row counts from `capture_scans` for scans with `dir_name` in their path."""
    return sum(
        row_count for description, row_count in scans if f"/{dir_name}" in description
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if value is None:
        return None
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(field_value, data_type.field(name).type)
            for name, field_value in value.items()
        }
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def _row_sort_key(row: tuple) -> list:
    """Return a sort key of text, then rounded numbers, so floating-point noise doesn't reorder rows."""
    numeric_types = (int, float, Decimal)
    text_values = [
        repr(value) for value in row if not isinstance(value, (*numeric_types, list))
    ]
    return [
        text_values,
        [round(float(value), 4) for value in row if isinstance(value, numeric_types)],
    ]


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
