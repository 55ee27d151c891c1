"""Tests for WARC round trips, indexing and range reads. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import with_conflicting_columns
from wreckoner.llm import warc
from wreckoner.llm.warc import WebArchive, coalesce_ranges
from wreckoner.llm.warc_records import Record
from wreckoner.operators import skew
from wreckoner.operators.frames import small_frame

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é"
PAGES = [
    *[(n, f"https://example.org/{n}", "é" * 50) for n in (9, 3, 5, None)],
    *[(n, "https://example.org/short", "x" * 99) for n in (10, 11)],
    *[(12, "https://example.org/twice", "y" * 200)] * 2,
    (13, None, None),
    (14, "", ""),
    (15, "https://example.org/a b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (16, "https://example.org/long", "<p>long</p>" * 500_000),
]
REVISITS = {9: 3, 5: 3, None: 3}


def create_pages_df(spark, rows):
    return small_frame(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "my archive")
    return WebArchive.write(
        with_conflicting_columns(create_pages_df(spark, PAGES)), path, file_bytes=1500
    )


def test_round_trip(archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha256(payload).hexdigest()
        record_fields = (
            ("revisit", 3, None) if page_id in REVISITS else ("response", None, payload)
        )
        expected.append(metadata + record_fields)
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert Counter(map(tuple, archive.read().select(columns).collect())) == Counter(
        expected
    )


def test_filtered_index_reads_only_selected_records(archive):
    urls = archive.read(archive.index().where("page_id BETWEEN 13 AND 15")).select(
        "page_id", "url"
    )
    escaped_url = "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"
    assert dict(urls.collect()) == {13: None, 14: None, 15: escaped_url}


def test_each_index_entry_points_to_standalone_gzip_member(archive):
    record_ids = {}
    for entry in sorted(archive.index().collect(), key=lambda row: row.record_type):
        compressed = Path(archive.records_path, entry.file).read_bytes()
        assert gzip.decompress(compressed).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record_bytes = gzip.decompress(
            compressed[entry.offset : entry.offset + entry.length]
        )
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            b"\r\n\r\n"
        )
        fields = Record.parse(record_bytes).fields
        record_ids[entry.page_id] = fields["warc-record-id"]
        assert fields.get("warc-refers-to") == (
            entry.refers_to and record_ids[entry.refers_to]
        )


def test_rebuilt_index_matches_original(spark, archive, tmp_path):
    rebuilt = WebArchive(
        spark, archive.records_path, str(tmp_path / "index")
    ).build_index()
    assert Counter(rebuilt.index().collect()) == Counter(archive.index().collect())


def test_detects_revisits_with_broadcast_disabled(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    index = WebArchive.write(
        create_pages_df(spark, PAGES), str(tmp_path / "archive")
    ).index()
    assert (
        dict(index.where("refers_to > 0").select("page_id", "refers_to").collect())
        == REVISITS
    )


def test_coalesces_nearby_byte_ranges():
    offsets = np.array([0, 10, 25, 100, 110, 150])
    lengths = np.array([10, 10, 5, 10, 40, 90])
    slices = coalesce_ranges(offsets, lengths, max_gap=5, max_read=50)
    assert list(slices) == [slice(0, 3), slice(3, 5), slice(5, 6)]


def test_truncated_file_raises(spark, archive, tmp_path):
    file_bytes = next(Path(archive.records_path).glob("*.warc.gz")).read_bytes()
    (tmp_path / "cut.warc.gz").write_bytes(file_bytes[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        WebArchive(spark, str(tmp_path), str(tmp_path / "index")).build_index()


def test_digest_mismatch_raises():
    page = dict(
        page_id=1, url=None, refers_to=None, payload=b"x", payload_digest="0" * 64
    )
    with pytest.raises(ValueError, match="digest"):
        Record.unpack(Record.of_page(page, "2024-01-01T00:00:00Z").pack(1)).to_page()


def test_empty_input(spark, tmp_path):
    assert (
        WebArchive.write(create_pages_df(spark, []), str(tmp_path / "archive"))
        .read()
        .collect()
        == []
    )


def test_batches_are_bounded_by_bytes_and_row_count():
    payloads = [bytes(2**20)] * 300 + [None] * 5000
    batches = list(warc._iter_batches({"payload": payload} for payload in payloads))
    assert [len(batch["payload"]) for batch in batches] == [2] * 150 + [4096, 904]
