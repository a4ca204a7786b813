"""Read and write delimited UTF-8 files with headers, preserving spaces, quotes and line breaks."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from covermill.errors import MissingInputError, SchemaError
from covermill.functions.columns import quoted
from covermill.functions.numbers import parse_decimal
from covermill.operators.reshape import create_literal_df
from covermill.schemas import Schema, to_ddl, require_columns
from covermill.sources.files import Folder, escape_glob
from covermill.sources.records import FILE_ID, ends_inside_quotes, read_records

# Use RFC 4180 (Excel-style) quoting and disable whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # This would default to the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_FRACTIONAL_TYPES = ("double", "float", "decimal")


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    sep: str = ",",
    decimal: str = ".",
    source_column: str | None = None,
) -> DataFrame:
    """Read the columns in `schema` from files, or from folders whose files share one header.

    Columns are matched by name in any order, and undeclared ones, such as a saved row index, are
    dropped. A missing path or column fails immediately. A malformed value, or a header that differs
    from the first in its folder, fails no later than when the file is read. Empty strings become
    null. With `decimal=","`, both comma and point are accepted as the decimal separator, and
    unparseable fractional values become null. `source_column` adds the index in `paths` of each
    row's source.

    Large files are always split across tasks. An initial scan extracts the headers and detects
    files with multiline values, which `read_records` splits into records before parsing.
    """
    input_paths = [paths] if isinstance(paths, str) else list(paths)
    missing = [path for path in input_paths if not Folder(spark, path).has_data()]
    if missing or not input_paths:
        raise MissingInputError(
            f"Input files not found: {', '.join(missing) or 'none listed'}"
        )

    uris_by_format, sources = defaultdict(set), []
    for path_index, files in enumerate(_inspect_files(spark, input_paths, sep)):
        headers = [
            tuple(next(csv.reader([file.first_line], delimiter=sep))) for file in files
        ]
        header = headers[0] if files else schema
        require_columns(header, schema, f"The header of {input_paths[path_index]}")
        for file, file_header in zip(files, headers, strict=True):
            if file.spans_lines and file_header != header:
                raise SchemaError(
                    f"{file.uri} has another header than the first of its folder"
                )
            uris_by_format[header, file.spans_lines].add(file.uri)
            sources.append((file.uri, path_index))

    decimal_columns = {
        name: parse_decimal(quoted(name), dtype)
        for name, dtype in schema.items()
        if decimal == "," and dtype.startswith(_FRACTIONAL_TYPES)
    }

    def read_file_group(header: Sequence[str], is_multiline: bool) -> DataFrame:
        dtypes = {name: schema.get(name, "string") for name in header}
        dtypes |= dict.fromkeys(decimal_columns, "string")
        options = {
            **CSV_OPTIONS,
            "sep": sep,
            "mode": "FAILFAST",
            "enforceSchema": "false",
        }
        uris = sorted(uris_by_format[header, is_multiline])
        if is_multiline:
            # Append a dummy field because the parser doubles a stray quote at the end of its input.
            padded_record = F.concat("record", F.lit(sep))
            row = F.from_csv(
                padded_record, to_ddl({**dtypes, "_end": "string"}), options
            ).alias("row")
            df = read_records(spark, uris, sep).select(row, "file")
            projected_df = df.selectExpr(
                *(f"row.{quoted(name)}" for name in schema), "file AS _file"
            )
        else:
            files = [escape_glob(unquote(uri)) for uri in uris]
            df = spark.read.options(**options).schema(to_ddl(dtypes)).csv(files)
            projected_df = df.selectExpr(*map(quoted, schema), f"{FILE_ID} AS _file")
        return projected_df.withColumns(decimal_columns)

    empty_df = create_literal_df(spark, [], to_ddl({**schema, "_file": "bigint"}))
    df = reduce(
        DataFrame.union, (read_file_group(*fmt) for fmt in uris_by_format), empty_df
    )
    if source_column:
        sources_df = create_literal_df(
            spark, sources, f"_file string, {source_column} int"
        )
        df = df.join(sources_df.withColumn("_file", F.xxhash64("_file")), "_file")
    return df.drop("_file")


def write_csv(
    df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write CSV with a header to a new folder, one file per task. Fails if the folder exists."""
    options = {
        **CSV_OPTIONS,
        "sep": sep,
        "timestampNTZFormat": _OUTPUT_TIMESTAMP_FORMAT,
    }
    df.write.options(**options).partitionBy(*partition_by).csv(path)


def _inspect_files(spark: SparkSession, paths: list[str], sep: str) -> list[list[Row]]:
    """Return `uri`, `first_line` and `spans_lines` for each non-blank file, grouped by path."""
    reader = spark.read.option("recursiveFileLookup", True)
    patterns = [escape_glob(path) for path in paths]
    lines_df = reader.text(patterns).select(
        F.col("_metadata.file_path").alias("uri"),
        F.expr(
            "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place"
        ),
        "value",
        ends_inside_quotes(F.col("value"), sep).alias("opens"),
    )
    files_df = (
        lines_df.where("(opens OR place IS NOT NULL) AND trim(value) != ''")
        .groupBy("uri")
        .agg(
            F.min_by("value", "place").alias("first_line"),
            F.bool_or("opens").alias("spans_lines"),
        )
    )
    files_by_uri = {urlsplit(file.uri): file for file in files_df.collect()}
    listings = (
        map(urlsplit, sorted(reader.text(pattern).inputFiles())) for pattern in patterns
    )
    return [
        [files_by_uri[uri] for uri in listing if uri in files_by_uri]
        for listing in listings
    ]
