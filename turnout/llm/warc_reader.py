"""Read WARC archives as a DataFrame of chunks, so that no record has to fit in memory."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import warc_format
from turnout.llm.batches import map_rows
from turnout.llm.skew import salted_join
from turnout.sources import files
from turnout.sources.tables import create_local_table
from turnout.workspace import materialize

MANIFEST = "manifest"
PAGE_ID_FIELD = "WARC-Page-ID"
CHUNK_BYTES = 64 << 10
STREAM_BUFFER_BYTES = 1 << 20

CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, data binary, bytes_so_far long, digest_so_far string, "
    "record_type string, page_id long, url string, payload_digest string, refers_to_record string"
)


def read_chunks(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads in ``directory`` as one row per ``chunk_bytes``. An empty payload yields one row.

    Reads the archives listed in the manifest, falling back to all ``*.warc`` and ``*.warc.gz`` files if
    there is none. Each archive is streamed by one task. Rows contain ``record_id``, 0-based ``chunk_no``,
    ``is_last``, ``data``, the payload's cumulative size and base32 SHA-1, and the record's type, page id,
    URL, declared ``payload_digest`` and ``refers_to_record``. The task fails with ``CorruptArchive``
    if a record is truncated or a response does not match its declared SHA-1.
    """
    directory = files.qualify_path(spark, directory)
    if files.exists(spark, f"{directory}/{MANIFEST}"):
        archives = spark.read.parquet(
            f"{files.escape_glob(directory)}/{MANIFEST}"
        ).select("archive")
    else:
        paths = files.glob_paths(spark, directory, "*.{warc,warc.gz}")
        archives = create_local_table(
            spark, [(path.rpartition("/")[2],) for path in paths], "archive string"
        )

    def read_partition(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (name,) in rows:
            yield from _read_archive_chunks(f"{directory}/{name}", chunk_bytes)

    return map_rows(
        archives.repartitionByRange(max(archives.count(), 1), "archive"),
        read_partition,
        CHUNK_SCHEMA,
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``url``.

    Size and digest are computed from the bytes read. A revisit record inherits them from the response
    it references, whose page id is returned as ``refers_to``. If that response is missing from
    ``chunks``, the revisit keeps its declared digest and has a null size.
    """
    records = materialize(chunks.filter("is_last").drop("data", "chunk_no", "is_last"))
    revisit_counts = records.groupBy("refers_to_record").agg(
        F.count("*").alias("n_rows")
    )
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"),
        F.struct("page_id", "bytes_so_far", "digest_so_far").alias("response"),
    )
    referenced_responses = revisit_counts.join(
        responses, "refers_to_record"
    ).dropDuplicates(["refers_to_record"])
    resolved = salted_join(
        records, referenced_responses, ["refers_to_record"], ["record_id"], "left"
    )
    is_revisit = F.col("record_type") == "revisit"
    digest = F.coalesce("response.digest_so_far", "payload_digest")
    return resolved.select(
        "page_id",
        F.when(is_revisit, F.col("response.bytes_so_far"))
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "url",
    )


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified URI to an Arrow filesystem and path, for use on executors."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, path = resolve_arrow_path(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw,
            STREAM_BUFFER_BYTES,
        )
        try:
            for headers, n_bytes, chunks in warc_format.read_records(
                stream, chunk_bytes
            ):
                yield from _build_chunk_rows(headers, n_bytes, chunks)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise warc_format.CorruptArchive(
                f"{uri} cannot be decompressed."
            ) from error


def _build_chunk_rows(
    headers: dict[str, str], n_bytes: int, chunks: Iterator[bytes]
) -> Iterator[tuple]:
    record_id, record_type, page_id = (
        headers.get(name)
        for name in ("warc-record-id", "warc-type", PAGE_ID_FIELD.lower())
    )
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    metadata = (
        record_type,
        page_id and int(page_id),
        headers.get("warc-target-uri"),
        declared_digest,
        headers.get("warc-refers-to"),
    )
    hasher = hashlib.sha1(usedforsecurity=False)
    n_read = 0
    for chunk_no, data in enumerate(chunks):
        hasher.update(data)
        n_read = n_read + len(data)
        digest = warc_format.encode_base32(hasher.digest())
        if (
            n_read == n_bytes
            and record_type == "response"
            and declared_digest not in (None, digest)
        ):
            raise warc_format.CorruptArchive(
                f"The payload of {record_id} does not have its declared digest."
            )
        yield record_id, chunk_no, n_read == n_bytes, data, n_read, digest, *metadata
