"""Tests for WARC round trips, file layout and corruption detection. All pages are synthetic."""

import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from hailway.llm.queries import archived_pages
from hailway.llm.warc import read_archives, write_archives
from tests.llm.corpus import make_df, random_text, with_conflicting_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same é</p>"),
    (3, "http://a.example/3", "<p>same é</p>"),
    (3, "http://a.example/3", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (4, "http://a.example/a b\r\nWARC-Type: forged", None),
    (5, None, ""),
    (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\n\x00" + random_text(0, 200_000)),
]


def test_edge_case_pages_round_trip_with_one_response_per_payload(spark, tmp_path):
    write_archives(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), "payload"
        ),
        str(tmp_path / "new archive"),
    )
    records = read_archives(spark, str(tmp_path / "new archive")).collect()
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    assert sorted(record.page_id for record in responses.values()) == [3, 5, 6]
    assert len({record.record_id for record in records}) == len(EDGE_CASE_PAGES)
    restored = [
        (row.page_id, responses[row.refers_to or row.record_id].payload.decode())
        for row in records
    ]
    assert sorted(restored, key=str) == sorted(
        [(page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES], key=str
    )
    assert {"about:blank", "http://a.example/a%20b%0D%0AWARC-Type:%20forged"} < {
        record.url for record in records
    }


def test_revisit_records_use_metadata_of_referenced_response(
    spark, tmp_path, as_if_large
):
    make_df(
        spark, EDGE_CASE_PAGES[:2] + EDGE_CASE_PAGES[4:6], PAGES_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    rows = sorted(archived_pages(spark, str(tmp_path)).collect())
    assert [
        (row.page_id, row.payload_bytes, row.record_type, row.refers_to) for row in rows
    ] == [
        (1, 14, "revisit", 3),
        (3, 14, "response", None),
        (4, 0, "revisit", 5),
        (5, 0, "response", None),
    ]
    assert rows[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_each_record_is_a_zstd_frame_compressed_with_embedded_dictionary(
    spark, tmp_path
):
    pages = [
        (
            n,
            f"http://a.example/{n}",
            f"<nav>{random_text(0, 100)}</nav>{random_text(n % 300, 20)}",
        )
        for n in range(600)
    ]
    manifest = write_archives(
        make_df(spark, pages, PAGES_SCHEMA, 1),
        str(tmp_path),
        min_revisit_bytes=9999,
        file_bytes=400_000,
    )
    assert manifest.count() == 2
    for entry in manifest.collect():
        data = (tmp_path / entry.file).read_bytes()
        magic, length = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + length])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id() > 0
        records, remaining = [], data[8 + length :]
        while remaining:
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert len(records) == entry.records
        assert all(
            record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            for record in records
        )
        assert (
            entry.size
            == len(data)
            < 0.5 * sum(len(zstandard.compress(record)) for record in records)
        )


def test_detects_truncation_and_refuses_to_overwrite_archive(spark, tmp_path):
    pages = make_df(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA)
    archive_path = tmp_path / write_archives(pages, str(tmp_path)).first().file
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(pages, str(tmp_path))
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(Exception, match="0 records instead of 1"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0
