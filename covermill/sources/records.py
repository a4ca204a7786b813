"""Parallel record splitting for delimited text with multiline values.

A task that starts in the middle of a file can't know whether it is inside a quoted value. It
therefore parses its byte range speculatively from both initial states, and stages the text in
blocks along with the record end offsets for each. The last block of a range gives the range's final
state for either initial state, and a prefix scan over those few rows resolves the actual initial
state of every range. Only records that cross a block boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covermill.errors import SchemaError
from covermill.functions.vectors import to_list_array
from covermill.operators.joins import lookup_join
from covermill.operators.reshape import create_literal_df
from covermill.sources.files import escape_glob
from covermill.workspace import materialize, stage

# Every line is tagged with its source file, and a hash is much cheaper than the full path.
FILE_ID = "xxhash64(_metadata.file_path)"

_BLOCK_BYTES = 1 << 20
# A record's ID is the ID of its first line, or this sentinel if it began in an earlier range.
_CONTINUED_RECORD = -1
_PARSE_STATE_SCHEMA = """
    struct<ends: binary, first_end: int, last_end: int, first_record: long, last_record: long,
           goes_on: boolean>
"""
_BLOCK_SCHEMA = f"""
    file long, start long, line long, text binary, runs_on boolean,
    outside {_PARSE_STATE_SCHEMA}, inside {_PARSE_STATE_SCHEMA}
"""


def ends_inside_quotes(line: Column, sep: str) -> Column:
    """Whether a line that begins a record ends inside a quoted value.

    As in Spark's parser, a quotation mark opens a value only at the start of a field, and whatever
    follows the closing one up to the separator is plain text.
    """
    sep_pattern = rf"\x{{{ord(sep):x}}}"
    quoted_prefix = '"(?:[^"]++|"")*+'
    pattern = rf'^(?:(?:{quoted_prefix}"|(?!"))[^{sep_pattern}]*+{sep_pattern})*+{quoted_prefix}\z'
    return line.contains('"') & line.rlike(pattern)


def read_records(spark: SparkSession, uris: Sequence[str], sep: str) -> DataFrame:
    """Return the raw text of each non-header `record`, with its `FILE_ID` as `file`.

    Records are terminated by LF or CRLF, and blank records are skipped. Raises `SchemaError` if a
    file ends inside a quoted value or uses unsupported line endings.
    """
    # Avoid staging as Parquet, whose reader would load thousands of these large rows per batch.
    blocks_df = materialize(_read_blocks(spark, uris, sep))
    ranges_df = stage(_resolve_range_states(blocks_df))
    for malformed_range in ranges_df.where("fault IS NOT NULL").take(1):
        files_df = create_literal_df(spark, zip(uris), "uri string")
        (uri,) = files_df.where(F.xxhash64("uri") == malformed_range["file"]).first()
        raise SchemaError(f"{uri} {malformed_range['fault']}")

    resolved_df = (
        lookup_join(blocks_df, ranges_df, ["file", "start"], "inner")
        .withColumn("course", F.expr("if(starts_inside, inside, outside)"))
        .select("file", "start", "line", "text", "course.*", "begun_at")
    )
    fragments_expr = """
        inline(array(
            struct(first_record AS record, substring(text, 1, nvl(first_end, 0)) AS piece),
            struct(last_record AS record, substring(text, nvl(last_end, 0) + 1) AS piece)))
    """
    boundary_records_df = (
        resolved_df.selectExpr("file", "start", "line", "begun_at", fragments_expr)
        .where("length(piece) > 0")
        .groupBy("file", F.expr(f"if(record = {_CONTINUED_RECORD}, begun_at, record)"))
        .agg(
            F.expr(
                "sort_array(collect_list((start, line, string(piece) AS piece))) AS pieces"
            )
        )
        .selectExpr("file", "binary(array_join(pieces.piece, ''))", "NULL")
    )
    combined_df = resolved_df.select("file", "text", "ends").union(boundary_records_df)
    return combined_df.mapInArrow(_split_records, "file long, record string")


def _read_blocks(spark: SparkSession, uris: Sequence[str], sep: str) -> DataFrame:
    """Group each range's lines into `text` blocks, parsed from both initial quote states."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for key, lines in _split_batches_by_range(batches):
            if key != current_key:
                current_key = key
                state = (_CONTINUED_RECORD, np.array([[False], [True]]))
                header = b""
            while key[1] == 0 and len(lines) and not header:
                header, lines = lines["value"][0].as_py().strip(), lines[1:]
            line_ids, *flags = (
                col.to_numpy(zero_copy_only=False) for col in lines.columns[3:]
            )
            text, parse_states = b"", [None, None]
            if len(lines):
                line_states = _track_quote_state(*state, line_ids, *flags)
                state = [values[:, -1:] for values in line_states]
                line_ends = np.cumsum(
                    pc.binary_length(lines["value"]).to_numpy() + 1, dtype=np.int32
                )
                parse_states = [
                    _build_parse_state(line_ends, *values)
                    for values in zip(*line_states, strict=True)
                ]
                line_list = to_list_array(lines["value"], [len(lines)])
                text = pc.binary_join(line_list, b"\n")[0].as_py() + b"\n"
            block = *key, line_ids.max(initial=0), text, b"\r" in header, *parse_states
            yield pa.record_batch([[value] for value in block], arrow_schema)

    files = [escape_glob(unquote(uri)) for uri in uris]
    value = F.col("value")
    stays_open = ~value.contains('"') | ends_inside_quotes(
        F.concat(F.lit('"'), value), sep
    )
    lines_df = spark.read.text(files, lineSep="\n").select(
        F.expr(f"{FILE_ID} AS file"),
        F.col("_metadata.file_block_start").alias("start"),
        value.cast("binary"),
        F.monotonically_increasing_id().alias("line"),
        ends_inside_quotes(value, sep).alias("opens"),
        stays_open.alias("stays_open"),
    )
    return lines_df.mapInArrow(build_blocks, schema)


def _split_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["value"]).to_numpy(), dtype=np.int64
        )
        keys = np.stack(
            [batch["file"], batch["start"], cumulative_bytes // _BLOCK_BYTES]
        )
        boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
        for begin, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[:2, begin].tolist(), batch[begin:end]


def _track_quote_state(
    record_id: np.ndarray | int,
    in_quotes: np.ndarray,
    line_ids: np.ndarray,
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's record ID and whether it ends inside quotes, for both initial states.

    Each line preserves the quote state, toggles it or resets it to a fixed value. The state after a
    line is therefore the value at the last reset, XORed with the parity of the toggles since then.
    """
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(line_ids)), -1)
    )
    ends_inside = (
        np.where(last_reset < 0, in_quotes, (opens_quote ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )
    starts_inside = np.hstack([in_quotes, ends_inside[:, :-1]])
    return (
        np.maximum.accumulate(np.where(starts_inside, record_id, line_ids), axis=1),
        ends_inside,
    )


def _build_parse_state(
    line_ends: np.ndarray, record_ids: np.ndarray, ends_inside: np.ndarray
) -> tuple:
    record_ends = line_ends[~ends_inside]
    first_end, last_end = record_ends[[0, -1]] if len(record_ends) else (None, None)
    return (
        record_ends.tobytes(),
        first_end,
        last_end,
        record_ids[0],
        record_ids[-1],
        ends_inside[-1],
    )


def _resolve_range_states(blocks_df: DataFrame) -> DataFrame:
    """Resolve whether each range `starts_inside` quotes, and the line where that record began.

    This is the same prefix scan as `_track_quote_state`, applied to ranges instead of lines.
    """
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("start")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = F.col("outside_goes_on")
    stays_open = F.col("inside_goes_on")
    toggle_parity = F.count_if(opens_quote & ~stays_open).over(running_window) % 2 == 1
    reset_state = F.last(
        F.when(opens_quote == stays_open, opens_quote != F.col("flips")), True
    ).over(running_window)
    last_record_expr = f"nullif(if(starts_inside, inside_last_record, outside_last_record), {_CONTINUED_RECORD})"
    last_block_aggs = [
        F.max_by(f"{state}.{field}", "line").alias(f"{state}_{field}")
        for state in ("outside", "inside")
        for field in ("last_record", "goes_on")
    ]
    return (
        blocks_df.groupBy("file", "start")
        .agg(*last_block_aggs, F.bool_or("runs_on").alias("runs_on"))
        .withColumn("flips", toggle_parity)
        .withColumn(
            "ends_inside", F.coalesce(reset_state, F.lit(False)) != F.col("flips")
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", 1, False).over(running_window)
        )
        .select(
            "file",
            "start",
            "starts_inside",
            F.last(F.expr(last_record_expr), True)
            .over(preceding_window)
            .alias("begun_at"),
            F.when(F.col("runs_on"), "ends its lines without a line feed")
            .when(
                F.max_by("ends_inside", "start").over(file_window),
                "ends inside a quoted value",
            )
            .alias("fault"),
        )
    )


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the records between each text's `ends` offsets. Null `ends` means a single record."""
    for batch in batches:
        for file_id, text, ends in zip(*batch.columns, strict=True):
            data = text.as_buffer()
            offsets = (
                np.frombuffer(ends.as_py(), np.int32)
                if ends.is_valid
                else [0, len(data)]
            )
            if len(offsets) > 1:
                buffers = pa.py_buffer(np.array(offsets, np.int32)), data
                raw_records = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
                is_non_blank = pc.match_substring_regex(
                    raw_records.view(pa.binary()), r"[^ \r\n]"
                )
                records = pc.ascii_rtrim(raw_records.filter(is_non_blank), "\r\n")
                yield pa.record_batch(
                    {"file": pa.repeat(file_id, len(records)), "record": records}
                )
