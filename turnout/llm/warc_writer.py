"""Write pages to WARC archives from a DataFrame of chunks, deduplicating identical payloads."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm import warc_format
from turnout.llm.batches import map_rows
from turnout.llm.skew import salted_join
from turnout.llm.warc_reader import (
    CHUNK_BYTES,
    MANIFEST,
    PAGE_ID_FIELD,
    STREAM_BUFFER_BYTES,
    resolve_arrow_path,
)
from turnout.sources import files
from turnout.sources.tables import write_table


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty ``output_dir``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest ``page_id`` gets a response record and the rest get revisit records
    that refer to it. Payloads are streamed to the writer in chunks of ``chunk_bytes``, and are
    hashed and compressed incrementally.

    Each task rolls over to a new archive after ``archive_bytes``. Archives are written to a
    temporary file and renamed on completion, so a retried task only overwrites its own output.
    The manifest table (``archive``, ``n_records``, ``n_bytes``) is written last and returned.

    Null HTML is treated as empty. Null URLs are omitted, and characters not allowed in a URI are
    percent-encoded. Rows with a null ``page_id`` are always responses. Duplicate rows are each
    written with the same record ID. Other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.glob_paths(spark, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(files.qualify_path(spark, output_dir), date, archive_bytes)
    chunks = _split_into_chunks(
        _build_records(pages, date, min_revisit_bytes), chunk_bytes
    )
    manifest = map_rows(
        chunks, writer.write, "archive string, n_records long, n_bytes long"
    )
    return write_table(manifest, f"{output_dir}/{MANIFEST}")


def _build_records(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Return a ``record`` struct of header values and the ``payload`` to store for each page."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
    can_dedup = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    df = df.withColumns(
        {
            "sha1": F.unhex(F.sha1("payload")),
            "check": F.when(can_dedup, F.xxhash64("payload")),
        }
    )
    hash_groups = df.groupBy("sha1", "check").agg(
        F.min("page_id").alias("original"), F.count("check").alias("n_rows")
    )
    df = salted_join(
        df,
        hash_groups.filter("n_rows > 1"),
        ["sha1", "check"],
        ["page_id", "url"],
        "left",
    )

    def make_record_id(*id_cols: Column | str) -> Column:
        return F.unhex(F.md5(F.concat_ws(" ", F.lit(date), *id_cols)))

    is_revisit = F.col("page_id") > F.col("original")
    record_id = F.when(
        F.col("page_id").isNull(), make_record_id("url", F.hex("sha1"))
    ).otherwise(make_record_id("page_id"))
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    record = F.struct(
        record_id.alias("id"),
        F.when(is_revisit, make_record_id("original")).alias("refers_to"),
        "page_id",
        "url",
        "sha1",
        F.length("payload").alias("n_bytes"),
    )
    return df.select(record.alias("record"), stored_payload.alias("payload"))


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each payload into numbered chunks. Only the first chunk carries the ``record`` struct."""
    # Sort for a deterministic order, so that task retries write identical archives.
    sorted_df = records.sortWithinPartitions(
        "record.page_id", "record.url", "record.sha1"
    )
    numbered_df = sorted_df.withColumn("record_no", F.monotonically_increasing_id())
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunk_array = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    chunks = numbered_df.select(
        "record_no", "record", F.posexplode(chunk_array).alias("chunk_no", "data")
    )
    return chunks.withColumn("record", F.when(F.col("chunk_no") == 0, F.col("record")))


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    archive_bytes: int

    def write(self, chunks: Iterator[tuple]) -> Iterator[tuple[str, int, int]]:
        """Write the chunks of one partition, and yield a manifest row for each archive."""
        fs, output_dir = resolve_arrow_path(self.folder)
        context, file_counter = TaskContext.get(), count()
        records = (rows for _, rows in groupby(chunks, itemgetter(0)))
        for first_record in records:
            name = f"pages-{context.partitionId():06d}-{next(file_counter):04d}.warc.gz"
            temp_path = f"{output_dir}/.{name}.{context.taskAttemptId()}.open"
            n_records = 0
            fs.create_dir(output_dir)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=STREAM_BUFFER_BYTES
            ) as stream:
                for rows in chain([first_record], records):
                    self._write_record(stream, rows)
                    n_records += 1
                    if stream.tell() >= self.archive_bytes:
                        break
                n_bytes = stream.tell()
            fs.move(temp_path, f"{output_dir}/{name}")
            yield name, n_records, n_bytes

    def _write_record(self, stream: BinaryIO, rows: Iterator[tuple]) -> None:
        _, record, _, data = next(rows)
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["n_bytes"],
        }
        block = [warc_format.head("HTTP/1.1 200 OK", http_headers)]
        n_bytes = len(block[0])
        is_revisit = record["refers_to"] is not None
        if not is_revisit:
            payload = chain([data], (data for *_, data in rows))
            block = chain(block, _verify_chunks(payload, record["sha1"]))
            n_bytes = n_bytes + record["n_bytes"]
        warc_headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _format_urn(record["id"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": record["url"]
            and quote(record["url"], safe=string.punctuation),
            PAGE_ID_FIELD: record["page_id"],
            "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(record['sha1'])}",
            "WARC-Profile": (
                warc_format.IDENTICAL_PAYLOAD_PROFILE if is_revisit else None
            ),
            "WARC-Refers-To": _format_urn(record["refers_to"]) if is_revisit else None,
            "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
        }
        warc_format.write_record(stream, warc_headers, n_bytes, block)


def _verify_chunks(chunks: Iterator[bytes], expected_sha1: bytes) -> Iterator[bytes]:
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk in chunks:
        digest.update(chunk)
        yield chunk
    if digest.digest() != expected_sha1:
        raise warc_format.CorruptArchive(
            "The chunks of a record do not add up to its payload."
        )


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=3).urn}>"
