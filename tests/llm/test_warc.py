"""Tests for writing and reading WARC archives. All pages and file corruption are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import shutil
import struct
from datetime import datetime

import pytest
import zstandard

from covermill.errors import MissingInputError
from covermill.llm import queries, warc
from covermill.llm.tables import read_corpus
from covermill.llm.warc import read_warc, restore_pages, split_records, write_warc
from covermill.operators.reshape import create_literal_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same, collect_as_dict, data_folder

PAGES_SCHEMA = "page_id long, url string, html string"
FIXED_TIMESTAMP = datetime(2024, 5, 6, 7, 8, 9)


@pytest.fixture(scope="module")
def sample(spark):
    return read_corpus(spark, data_folder("sf0.01"), "pages")


@pytest.fixture(scope="module")
def folder(sample, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    write_warc(sample, str(path), FIXED_TIMESTAMP, archive_bytes=100_000)
    return path


def test_round_trip_preserves_pages(spark, sample, folder):
    assert len(list(folder.glob("*.warc.zst"))) > 1
    assert_same(restore_pages(read_warc(spark, str(folder))), sample)


def test_records_decompress_independently_with_embedded_dictionary(spark, folder):
    file = min(folder.glob("*.warc.zst"))
    data = file.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    decompressor = zstandard.ZstdDecompressor(dictionary)

    locations = (
        read_warc(spark, str(folder)).select("archive", "offset", "length").collect()
    )
    frames = [
        data[offset : offset + length]
        for path, offset, length in sorted(locations)
        if file.name in path
    ]
    records = [decompressor.decompress(frame) for frame in frames]
    assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
        dictionary.dict_id()
    }
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert all(b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in record for record in records)
    assert decompressor.stream_reader(data, read_across_frames=True).read() == b"".join(
        records
    )
    assert sum(map(len, frames)) < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_truncated_or_corrupt_archive_raises(folder):
    data = min(folder.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends inside"):
        list(split_records(data[:-20]))
    with pytest.raises(zstandard.ZstdError):
        list(split_records(data[:-50] + bytes([data[-50] ^ 1]) + data[-49:]))


def test_handles_edge_case_pages(spark, tmp_path):
    adversarial_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é😀"
    large_html = "<p>é</p>" * 500_000
    rows = [
        (5, "https://a.example/", adversarial_html),
        (3, "https://a.example/ é\r\nWARC-Type: x", adversarial_html),
        (None, "https://b.example/", adversarial_html),
        (7, None, None),
        (8, "", ""),
        *[(9, "https://c.example/", large_html)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA), "content", "original"
    )
    write_warc(pages_df, str(tmp_path / "a [b]"), FIXED_TIMESTAMP)
    records_df = read_warc(spark, str(tmp_path / "a [b]"))
    payload_size = len(adversarial_html.encode())
    assert_same(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes"),
        [
            (3, "response", None, payload_size),
            (5, "revisit", 3, payload_size),
            (None, "revisit", 3, payload_size),
            (7, "response", None, 0),
            (8, "revisit", 7, 0),
            *[(9, "response", None, 4_500_000)] * 2,
        ],
    )
    restored_df = restore_pages(records_df)
    assert_same(
        restored_df.select("page_id", "html"),
        [(page_id, html or "") for page_id, _, html in rows],
    )
    urls = collect_as_dict(restored_df, "page_id", "url")
    assert (urls[3], urls[7]) == (
        "https://a.example/%20%C3%A9%0D%0AWARC-Type:%20x",
        "about:blank",
    )


def test_duplicates_reference_original_response_unless_payload_is_small(
    spark, tmp_path
):
    rows = [
        (n, f"https://a.example/{n}", "large" if n % 2 else "tiny") for n in range(40)
    ]
    write_warc(
        create_literal_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "a"),
        FIXED_TIMESTAMP,
        min_revisit_bytes=5,
    )
    records_df = read_warc(spark, str(tmp_path / "a"))
    expected = {n: 1 if n % 2 and n > 1 else None for n in range(40)}
    assert collect_as_dict(records_df, "page_id", "refers_to") == expected
    refers_to_header = f"WARC-Refers-To: {collect_as_dict(records_df, 'page_id', 'record_id')[1]}".encode()
    archives = (file.read_bytes() for file in (tmp_path / "a").glob("*.warc.zst"))
    assert (
        sum(
            refers_to_header in record
            for archive in archives
            for *_, record in split_records(archive)
        )
        == 19
    )


@pytest.mark.parametrize("pages", [1, 60])
def test_writes_compression_dictionary_for_large_pages(spark, tmp_path, pages):
    rng = random.Random(1)
    rows = [
        (n, f"https://a.example/{n}", f"<p>{generate_text(rng, 7000)}</p>")
        for n in range(pages)
    ]
    write_warc(
        create_literal_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "a"),
        FIXED_TIMESTAMP,
    )
    magic_bytes = {
        file.read_bytes()[:4] for file in (tmp_path / "a").glob("*.warc.zst")
    }
    assert magic_bytes == {struct.pack("<I", 0x184D2A5D)}
    assert_same(restore_pages(read_warc(spark, str(tmp_path / "a"))), rows)


def test_reading_unpublished_write_raises(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(warc, "_publish_archives", lambda *_: None)
    write_warc(
        create_literal_df(spark, [(1, None, "x")], PAGES_SCHEMA),
        str(tmp_path / "a"),
        FIXED_TIMESTAMP,
    )
    assert "too small to train a dictionary" in caplog.text
    with pytest.raises(MissingInputError):
        read_warc(spark, str(tmp_path / "a"))


def test_detects_missing_archive(spark, sample, folder, tmp_path):
    def ignore_first_archive(_, names):
        return [min(name for name in names if name.endswith(".warc.zst"))]

    incomplete_dir = str(
        shutil.copytree(folder, tmp_path / "copy", ignore=ignore_first_archive)
    )
    with pytest.raises(MissingInputError):
        read_warc(spark, incomplete_dir)
    assert 0 < read_warc(spark, incomplete_dir, foreign=True).count() < sample.count()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(
        create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path / "a"), FIXED_TIMESTAMP
    )
    assert read_warc(spark, str(tmp_path / "a")).collect() == []


def test_archive_listing_matches_sample_corpus(spark, sample):
    payloads = [(page.page_id, page.html.encode()) for page in sample.collect()]
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in payloads
    ]
    assert_same(queries.archived_pages(spark, data_folder("sf0.01")), expected)
