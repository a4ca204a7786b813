"""Read and write web archives (WARC 1.1), compressed per record with a shared dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the
dictionary, then one frame per record, which allows random access to records by offset.
"""

from __future__ import annotations

import base64
import hashlib
import json
import logging
import string
import struct
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.errors import MissingInputError
from covermill.llm.batches import map_records
from covermill.llm.frames import bounded_sample, text_or_empty
from covermill.operators.joins import lookup_join
from covermill.sources.files import Folder, escape_glob
from covermill.workspace import stage

_log = logging.getLogger(__name__)

# Skippable frames have one of sixteen magic numbers, followed by their size.
_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_MANIFEST_FILE = "_archives.json"

RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, url string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    sample_records: int = 1000,
    sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of (page_id, url, html) to `.warc.zst` files in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id is
    written as a response and the others as revisits of it. The dictionary is trained on at most
    `sample_records` records of any size, with the `sample_bytes` budget split evenly. Payloads over
    their share are truncated to their head and tail. If the sample is too small, a warning is
    logged and no dictionary is used. Files roll over once they reach `archive_bytes`.

    Archives are built in tasks and committed by Spark's writer, so any Spark-supported file system
    works and failed or retried tasks leave no partial output. A manifest, which `read_warc`
    requires, is written last.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Spaces,
    control and non-ASCII characters in urls are percent-encoded. Duplicate rows are preserved. A
    page with a null id is never a revisit target. Other columns are ignored, and empty input
    produces a folder with no archives. A naive `captured_at` is treated as UTC.
    """
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    half_budget = max(1, sample_bytes // (2 * sample_records))
    head_and_tail = F.concat(
        F.substring("payload", 1, half_budget),
        F.substring("payload", -half_budget, half_budget),
    )
    excerpt = F.when(F.length("payload") > 2 * half_budget, head_and_tail).otherwise(
        F.col("payload")
    )
    excerpts = captures.withColumn("payload", excerpt)
    sample = bounded_sample(
        excerpts, F.struct("page_id", "url"), sample_records
    ).collect()
    pages_by_payload = {bytes(page.payload): page for page in sample}
    training_records = [
        _serialize_record(*page[:2], payload, None, warc_date)
        for payload, page in pages_by_payload.items()
    ]
    dictionary = _train_dictionary(training_records, dictionary_bytes, level)
    dictionary_frame = (
        _build_skippable_frame(_DICTIONARY_FRAME, zstandard.compress(dictionary))
        if dictionary
        else b""
    )

    def build_archives(rows: Iterator[tuple]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        frames = bytearray()
        for row in rows:
            frames += compressor.compress(_serialize_record(*row, warc_date))
            if len(frames) >= archive_bytes:
                yield (dictionary_frame + frames,)
                frames = bytearray()
        if frames:
            yield (dictionary_frame + frames,)

    captures_with_targets = _with_revisit_targets(captures, min_revisit_bytes)
    archives = map_records(captures_with_targets, build_archives, "file binary")
    # The text writer copies string bytes verbatim but always appends a line separator. Use an
    # empty skippable frame as the separator, since all Zstandard readers ignore it.
    archives.selectExpr("string(file)").write.options(
        maxRecordsPerFile=1,
        compression="none",
        lineSep=_build_skippable_frame(_SKIPPABLE, b"").decode(),
    ).text(folder)
    _publish_archives(pages.sparkSession, folder)


def read_warc(spark: SparkSession, folder: str, foreign: bool = False) -> DataFrame:
    """Read the `.warc.zst` files in a folder as one row per record; see `RECORD_SCHEMA`.

    archive, offset and length locate the record's frames. A revisit has a null payload, but carries
    the size and base32 SHA-1 digest of the payload it references. A corrupt or truncated frame, or
    a payload digest mismatch, fails the job. Tasks load whole files into memory.

    Raises `MissingInputError` if the write was incomplete or files have since been added or
    removed. Set `foreign` to skip this check for archives written by another tool.
    """
    files = _read_archive_files(spark, folder)
    if not foreign:
        archive_dir = Folder(spark, folder)
        if not archive_dir.names(_MANIFEST_FILE) or archive_dir.read_text(
            _MANIFEST_FILE
        ) != _manifest(files):
            raise MissingInputError(
                f"The archives in {folder} are not those of a finished write"
            )

    def read_archives(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in files:
            for offset, length, record in split_records(content):
                yield path, offset, length, *_parse_record(record)

    return map_records(files.select("path", "content"), read_archives, RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct page_id, url and html for each response and revisit in `read_warc` output."""
    captures = stage(records.where("record_type IN ('response', 'revisit')"))
    responses = captures.where("record_type = 'response'")
    key_columns = ["page_id", "payload_digest"]
    payloads = responses.select(*key_columns, "payload").dropDuplicates(key_columns)
    revisits = lookup_join(
        captures.where("record_type = 'revisit'").drop("payload"),
        payloads,
        {"refers_to": "page_id", "payload_digest": "payload_digest"},
    )
    return responses.unionByName(revisits).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )


def split_records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each record in an archive."""
    data = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(data):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, data, offset)
        if magic & ~0xF == _SKIPPABLE:
            offset += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if magic == _DICTIONARY_FRAME:
                content = bytes(data[offset - size : offset])
                is_compressed = content.startswith(zstandard.FRAME_HEADER)
                dictionary = zstandard.decompress(content) if is_compressed else content
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
            continue
        frame = decompressor.decompressobj()
        chunks = []
        end = offset
        while not frame.eof:
            if end == len(data):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            compressed = data[end : end + 8192]
            chunks.append(frame.decompress(compressed))
            end += len(compressed)
        end -= len(frame.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _with_revisit_targets(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each capture's revisit target as `original`, grouping by hash rather than by payload."""
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_groups = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
            ),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    return lookup_join(
        hashed, stage(duplicate_groups.drop("pages")), ["content"]
    ).selectExpr(
        *captures.columns,
        "if(page_id <=> original.page_id, NULL, original) AS original",
    )


def _train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary capped at 10% of the sample size; return empty bytes if too small."""
    total_bytes = sum(map(len, records))
    size = min(size, total_bytes // 10)
    chunk_size = total_bytes // 16
    if size < 256:
        _log.warning(
            "A sample of %d bytes is too small to train a dictionary on", total_bytes
        )
        return b""
    # The trainer needs several samples, so split long records into chunks.
    samples = [
        record[i : i + chunk_size]
        for record in records
        for i in range(0, len(record), chunk_size)
    ]
    return zstandard.train_dictionary(size, samples, k=200, d=8, level=level).as_bytes()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(content)) + content


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    warc_date: str,
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if `original` is set."""
    digest = _compute_payload_digest(payload)
    target_uri = _encode_target_uri(url)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, target_uri, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if original:
        original_uri = _encode_target_uri(original["url"])
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original_uri, digest, warc_date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    """Parse a WARC record into the `RECORD_SCHEMA` columns from record_type onward."""
    fields, body = _parse_header(record)
    if len(body) != int(fields["content-length"]) + len(_BLANK_LINE):
        raise ValueError(f"{fields['warc-record-id']} doesn't fill exactly one frame")
    http_headers = {}
    payload = body[: -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_header(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared_digest
        payload = None
    else:
        size = len(payload)
        digest = _compute_payload_digest(payload)
        if algorithm == "sha1" and declared_digest != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} doesn't match its digest"
            )
    return (
        fields["warc-type"],
        fields["warc-record-id"],
        fields.get("warc-target-uri"),
        _parse_optional_int(fields.get("page-id")),
        _parse_optional_int(fields.get("refers-to-page-id")),
        size,
        digest,
        payload,
    )


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the WARC or HTTP header fields keyed by lowercase name, and the remaining bytes."""
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _make_record_id(
    page_id: int | None, target_uri: str, digest: str, warc_date: str
) -> str:
    """Build a deterministic id so that revisits can reference records written by other tasks."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {warc_date} {page_id} {digest}').urn}>"


def _read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter="*.warc.zst"
    )


def _manifest(files: DataFrame) -> str:
    """Return the archive count and total bytes as JSON, using only file metadata."""
    totals = files.selectExpr("count(*) AS archives", "sum(length) AS bytes").first()
    return json.dumps(totals.asDict())


def _publish_archives(spark: SparkSession, folder: str) -> None:
    """Rename part files to `.warc.zst` (Spark can't set the extension) and write the manifest."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    archive_dir = Folder(spark, folder)
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename(name: str) -> None:
        source_path = hadoop_path(f"{folder}/{name}")
        target_path = hadoop_path(f"{folder}/{name.removesuffix('.txt')}.warc.zst")
        if fs.getFileStatus(source_path).getLen() and not fs.rename(
            source_path, target_path
        ):
            raise OSError(f"Could not rename {folder}/{name}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, archive_dir.names("part-*.txt")))
    archive_dir.create_text(
        _MANIFEST_FILE, _manifest(_read_archive_files(spark, folder))
    )
