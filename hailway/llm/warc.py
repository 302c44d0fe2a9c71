"""Read and write WARC 1.1 web archives with Zstandard dictionary compression (``.warc.zst``).

Each record is a separate frame, which allows random access by offset. Small records compress poorly on their
own, so each file starts with a dictionary, trained on its first records and stored in a skippable frame.
A folder's ``_manifest`` table lists its files. Spark commits that table, so files left by failed or duplicate
task attempts are never read.
"""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hailway.llm.frames import (
    digest,
    deduplicate_flagged_rows,
    text_or_empty,
    repeat_rows,
    store,
)
from hailway.llm.tasks import (
    Batches,
    created,
    map_batches,
    open_input_file,
    slice_batches,
)
from hailway.operators.joins import lookup_join
from hailway.sources.files import qualify_path

# The dictionary's skippable frame starts with this magic number, followed by the content length.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_DICTIONARY_BYTES = 110 * 1024
_TRAINING_BYTES = 4 * 2**20
_SAMPLE_BYTES = 16 * 1024
_MIN_SAMPLES = 16
_BYTES_PER_BATCH = 8 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write pages (page_id, url, html) to WARC files in ``folder`` and return the manifest (file, records, size).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response record, and the others as revisit records that reference it. Output rolls over to a new file after
    ``file_bytes`` of uncompressed records. The write fails if the folder already has a manifest.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Null ids sort lowest and ties are broken by the largest url. Among duplicate rows, exactly one
    becomes the response. Other columns are ignored. Empty input produces no archive files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        digest(payload).alias("key"),
    )
    originals = store(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("key", "page_id", "url")
        .agg(F.count("*").alias("rows"))
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url", "rows")).alias("original"),
            F.sum("rows").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    is_original = F.struct("page_id", "url") == F.struct(
        "original.page_id", "original.url"
    )
    rows = lookup_join(rows, originals, {"key": "key"}).withColumn("repeat", F.lit(0))
    is_tied = F.col("original.rows") > 1
    if not originals.where(is_tied).isEmpty():
        rows = deduplicate_flagged_rows(rows, ["key"], is_original & is_tied)
        repeat_count = F.when(is_original & is_tied, F.col("original.rows")).otherwise(
            1
        )
        rows = repeat_rows(rows.withColumn("times", repeat_count), "times", "repeat")
    is_revisit = F.isnotnull("original") & (~is_original | (F.col("repeat") > 0))
    rows = rows.select(
        "page_id", "url", "payload", "key", "original", is_revisit.alias("revisit")
    )

    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder, uuid.uuid4(), date, level, file_bytes
    )
    map_batches(
        rows, write_partition, "file string, records long, size long"
    ).write.parquet(f"{folder}/_manifest")
    return _read_manifest(spark, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC records in ``folder``.

    The columns are page_id, url, record_type, record_id, refers_to, payload_digest and payload. A revisit record
    has a null payload, and ``refers_to`` is the id of the record that stores it. The read fails if a payload doesn't
    match its digest or a file's record count doesn't match the manifest.
    """
    folder = qualify_path(spark, folder)
    manifest = _read_manifest(spark, folder)
    manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        manifest,
        partial(_read_files, folder),
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/_manifest/*.parquet")


def _write_files(
    folder: str,
    run: uuid.UUID,
    date: str,
    level: int,
    file_bytes: int,
    batches: Batches,
) -> Batches:
    pages = (
        page
        for batch in slice_batches(batches, "payload", _BYTES_PER_BATCH)
        for page in batch.to_pylist()
    )
    records = (_serialize_record(page, run, date) for page in pages)
    for first_record in records:
        file_name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with created(f"{folder}/{file_name}") as sink:
            record_count = _write_compressed(
                _take_until_size(chain([first_record], records), file_bytes),
                sink,
                level,
            )
            file_size = sink.tell()
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "size": [file_size]}
        )


def _serialize_record(page: dict, run: uuid.UUID, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = page["revisit"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    # Derive the response id from the payload digest so that revisit records in other tasks can reference it.
    response_id = uuid.uuid5(run, page["key"].hex()) if original else uuid.uuid4()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(uuid.uuid4() if is_revisit else response_id).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Hailway-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{response_id.urn}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _write_compressed(records: Iterator[bytes], sink: BinaryIO, level: int) -> int:
    """Write one dictionary-compressed archive to ``sink`` and return its record count."""
    training_records = list(_take_until_size(records, _TRAINING_BYTES))
    samples = [
        record[i : i + _SAMPLE_BYTES]
        for record in training_records
        for i in range(0, len(record), _SAMPLE_BYTES)
    ]
    dictionary_size = min(_DICTIONARY_BYTES, max(sum(map(len, samples)) // 16, 1024))
    # Dictionary training fails with too few samples, so repeat them for very small files.
    samples *= -(-_MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        dictionary_size, samples, k=256, d=8, split_point=1.0, level=level
    )
    compressed_dictionary = zstandard.compress(dictionary.as_bytes())
    sink.write(
        _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    record_count = 0
    for record in chain(training_records, records):
        sink.write(compressor.compress(record))
        record_count += 1
    return record_count


def _read_files(folder: str, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_input_file(f"{folder}/{entry['file']}") as source:
            records, record_count = _parse_records(_open_decompressed(source)), 0
            while chunk := list(
                _take_until_size(
                    records,
                    _BYTES_PER_BATCH,
                    lambda record: 512 + len(record["payload"] or b""),
                )
            ):
                record_count += len(chunk)
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {record_count} records instead of {entry['records']}"
            )


def _open_decompressed(source: BinaryIO) -> BinaryIO:
    magic, length = _FRAME_HEADER.unpack(source.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(source.read(length))
    )
    return io.BufferedReader(
        zstandard.ZstdDecompressor(dictionary).stream_reader(
            source, read_across_frames=True
        )
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        fields = dict(
            line.decode().rstrip("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(fields["Content-Length"]) + 4)[:-4]
        payload = (
            None
            if fields["WARC-Type"] == "revisit"
            else block.partition(b"\r\n\r\n")[2]
        )
        expected_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and _sha1(payload) != expected_digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
        yield {
            "page_id": (
                int(fields["Hailway-Page-ID"]) if "Hailway-Page-ID" in fields else None
            ),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to": fields.get("WARC-Refers-To"),
            "payload_digest": expected_digest,
            "payload": payload,
        }


def _take_until_size(items: Iterable, limit: int, size_fn=len) -> Iterator:
    """Yield items until their total size reaches ``limit``, leaving the rest of the iterator unconsumed."""
    for item in items:
        yield item
        if (limit := limit - size_fn(item)) <= 0:
            return


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
