"""Tests that pages round-trip through WARC archives byte for byte and that corruption is detected."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from tests.llm import plain
from tests.support import to_sorted_tuples
from turnout.llm import warc_format
from turnout.llm.warc_reader import list_records, read_chunks
from turnout.llm.warc_writer import write_archives
from turnout.sources.tables import create_local_table

# Synthetic pages. One URL attempts WARC header injection and one payload mimics a WARC record.
LONG_PAGE = " ".join(plain.random_words(random.Random(0), 60_000)) + "é" * 3000
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
PAGES = [
    *[
        (1, "http://a.example/é x\r\nWARC-Type: revisit", LONG_PAGE),
        (2, None, FORGED_RECORD),
        (3, "", LONG_PAGE),
    ],
    *[
        (-4, "http://b.example", None),
        (5, "http://b.example", ""),
        (6, "u", "x" * 2000),
        (6, "u", "x" * 2000),
    ],
    *((n, f"http://c.example/{n}", "<p>Not found</p>") for n in range(100, 400)),
    (None, "http://d.example", "<p>Not found</p>"),
]


def pages_table(spark, rows):
    return plain.with_conflicting_columns(
        create_local_table(spark, rows, "page_id long, url string, html string")
    ).repartition(3)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("min_revisit_bytes", [0, 100])
def test_records_match_source_pages(spark, tmp_path, min_revisit_bytes):
    output_dir = str(tmp_path / "crawl [1] 100%")
    options = {"chunk_bytes": 1000, "archive_bytes": 20_000}
    manifest = write_archives(
        pages_table(spark, PAGES), output_dir, min_revisit_bytes, **options
    ).collect()
    assert (
        sum(archive.n_records for archive in manifest) == len(PAGES)
        and len(manifest) > 3
    )

    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    first_id_by_payload = {
        payloads[page_id]: page_id
        for page_id in sorted(payloads.keys() - {None}, reverse=True)
    }
    chunks_df = read_chunks(spark, output_dir, chunk_bytes=777)
    records = list_records(chunks_df).collect()
    assert len(records) == len(PAGES)
    for record in records:
        payload = payloads[record.page_id]
        is_revisit = (
            record.page_id not in (None, first_id_by_payload[payload])
            and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        assert record[1:5] == (len(payload), sha1(payload), *type_and_reference)
    assert "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit" in {
        record.url for record in records
    }

    reassembled = defaultdict(bytes)
    for chunk in (
        chunks_df.filter("record_type = 'response'")
        .distinct()
        .orderBy("chunk_no")
        .collect()
    ):
        reassembled[chunk.page_id] += chunk.data
        assert len(chunk.data) <= 777
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(reassembled[chunk.page_id]),
            sha1(reassembled[chunk.page_id]),
        )
    assert reassembled.items() <= payloads.items()


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk, n_chunks = bytes(1 << 16), 1000
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as stream:
        warc_format.write_record(
            stream, {}, n_chunks * len(chunk), (chunk for _ in range(n_chunks))
        )
    with gzip.open(tmp_path / "large.warc.gz") as stream:
        sizes = [
            sum(map(len, chunks))
            for _, _, chunks in warc_format.read_records(stream, len(chunk))
        ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [n_chunks * len(chunk)] and peak_bytes < 30 * len(chunk)


def test_reads_and_validates_third_party_archive(spark, tmp_path):
    def build_archive(payload, declared_payload):
        block = b"HTTP/1.0 200 OK\nServer: any\n\n" + payload
        fields = f"warc-type: response\r\nWARC-Payload-Digest: sha1:{sha1(declared_payload)}\r\nContent-Length: {len(block)}"
        header = f"WARC/1.0\r\n{fields}\r\nContent-Type: application/http;\r\n msgtype=response\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    (tmp_path / "other.warc").write_bytes(build_archive(b"hello", b"hello"))
    assert to_sorted_tuples(
        read_chunks(spark, str(tmp_path)).select("data", "page_id")
    ) == [(b"hello", None)]
    for corrupt_archive in (
        build_archive(b"jello", b"hello"),
        build_archive(b"hello", b"hello")[:-6],
        b"<html>",
    ):
        (tmp_path / "other.warc").write_bytes(corrupt_archive)
        with pytest.raises(PythonException, match="CorruptArchive"):
            read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives_and_reused_output_dir_raises(spark, tmp_path):
    assert write_archives(pages_table(spark, []), str(tmp_path)).collect() == []
    assert list_records(read_chunks(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages_table(spark, PAGES), str(tmp_path))
