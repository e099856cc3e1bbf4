"""Archive web pages as WARC files, and read WARC files as a table of chunks.

A payload can be too large for a single row, so the reader streams it without buffering the whole
record. Each chunk row has a record ID, a chunk number and a running digest. A record's last chunk
carries the total size and final digest, so listing and verifying records needs no shuffle.

Tasks access the files through PyArrow's file systems: shared mounts, HDFS, S3 and GCS.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sha1,
    substring,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapstand.functions import column
from tapstand.llm.warc_format import (
    CHUNK_BYTES,
    format_header_block,
    read_chunks,
    write_record,
)
from tapstand.operators.joins import join_lookup
from tapstand.session import shuffle_partitions
from tapstand.sources.files import Location

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_SCHEMA = "path string, n_pages long, n_bytes long"
_CHUNKS_SCHEMA = (
    "path string, record_no long, record_id string, chunk_no long, data binary, bytes_so_far long, "
    "digest_so_far string, is_last boolean, warc_headers string, http_headers string, error string"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    key: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    *,
    media_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new directory and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest integer
    key becomes the response, and the others become revisit records that refer to it. The manifest
    is committed last and lists only files from successful tasks, so retries add no duplicates.

    A null payload is written as empty, a null URI becomes ``about:blank``, and null keys sort
    lowest. Duplicate rows each get a record. Other columns are not read.
    """
    output_dir = Location(pages.sparkSession, output_dir).full_path()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_page(out: io.BufferedWriter, page: dict, body: pa.Buffer) -> None:
        is_revisit = page["refers_to"] is not None
        digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": date,
            "WARC-Target-URI": re.sub(
                r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), page["uri"]
            ),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": page["refers_to"],
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
        }
        http_fields = {"Content-Type": media_type, "Content-Length": len(body)}
        http_headers = format_header_block("HTTP/1.1 200 OK", http_fields)
        write_record(out, fields, http_headers, b"" if is_revisit else memoryview(body))

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pages = chain.from_iterable(
            zip(batch.drop_columns("payload").to_pylist(), batch["payload"])
            for batch in batches
        )
        for first_page in pending_pages:
            archive_id = uuid.uuid4()
            path = f"{output_dir}/archives/{archive_id}.warc.gz"
            with _open_writer(path) as out:
                _write_warcinfo(out, archive_id, date)
                for n_pages, (page, body) in enumerate(
                    chain([first_page], pending_pages), 1
                ):
                    write_page(out, page, body.as_buffer())
                    if (n_bytes := out.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "n_pages": [n_pages], "n_bytes": [n_bytes]}
            )

    records = _plan_records(pages, key, uri, payload, min_revisit_bytes)
    records.mapInArrow(write_archives, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return pages.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{output_dir}/manifest"
    )


def read_warc(
    archives: DataFrame, path: str = "path", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the plain or gzipped WARC files listed in ``archives``, one row per payload chunk.

    The schema is ``path`` plus the fields of ``warc_format.Chunk``. Paths are deduplicated and null
    paths are skipped. A corrupt file yields the records before the corruption, followed by a row
    with ``error`` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHUNKS_SCHEMA))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema)

    def read_archive(name: str) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _resolve_file_system(name)
        rows, buffered_bytes = [], 0
        with fs.open_input_stream(fs_path, compression=None) as source:
            for chunk in read_chunks(source, chunk_bytes):
                rows.append((name, *chunk))
                buffered_bytes += (
                    len(name) + len(chunk.data) + len(chunk.warc_headers or "")
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path in batch["path"].to_pylist():
                yield from read_archive(archive_path)

    paths = archives.select(column(path).alias("path")).dropna().distinct()
    repartitioned = paths.repartition(shuffle_partitions(archives.sparkSession))
    return repartitioned.mapInArrow(read_archives, _CHUNKS_SCHEMA)


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the size and hex SHA-1 of its full payload.

    Revisit records store no payload, so their size and digest come from the headers. For other
    records both are computed from the bytes read, and ``digest_matches`` checks the computed digest
    against the header.
    """
    record_type = _extract_header("warc_headers", "WARC-Type")
    is_revisit = record_type == "revisit"
    header_size = _extract_header("http_headers", "Content-Length").try_cast("long")
    header_digest = _sha1_to_hex(_extract_header("warc_headers", "WARC-Payload-Digest"))
    return chunks.filter("is_last").select(
        "path",
        "record_no",
        "record_id",
        record_type.alias("record_type"),
        _extract_header("warc_headers", "WARC-Target-URI").alias("target_uri"),
        _extract_header("warc_headers", "WARC-Refers-To").alias("refers_to"),
        when(is_revisit, header_size)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        when(~is_revisit, header_digest == col("digest_so_far")).alias(
            "digest_matches"
        ),
        (col("chunk_no") + 1).alias("n_chunks"),
        "error",
    )


def key_of(record_id: str) -> Column:
    """Extract the source row's key from a record ID generated by ``write_warc``."""
    return regexp_extract(record_id, r"^<urn:tapstand:\w+:(-?\d+)>$", 1).try_cast(
        "long"
    )


def _plan_records(
    pages: DataFrame, key: str, uri: str, payload: str, min_revisit_bytes: int
) -> DataFrame:
    def build_record_id(key_col: str) -> Column:
        return concat(
            lit("<urn:tapstand:"), concat_ws(":", "digest", key_col), lit(">")
        )

    records = pages.select(
        column(key).cast("long").alias("key"),
        coalesce(make_valid_utf8(column(uri)), lit("about:blank")).alias("uri"),
        coalesce(column(payload).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    large = records.filter(length("payload") >= min_revisit_bytes)
    originals = large.groupBy("digest").agg(
        F.max("key").alias("original"), count("*").alias("n")
    )
    records = join_lookup(
        records, originals.filter("n > 1").drop("n"), ["digest"], "left"
    )
    is_revisit = expr("original IS NOT NULL AND NOT key <=> original")
    return records.select(
        build_record_id("key").alias("record_id"),
        when(is_revisit, build_record_id("original")).alias("refers_to"),
        "uri",
        "digest",
        "payload",
    )


def _write_warcinfo(out: io.BufferedWriter, name: uuid.UUID, date: str) -> None:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{name.urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    write_record(out, fields, b"software: tapstand\r\nformat: WARC File Format 1.1\r\n")


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path within it."""
    uri = re.sub("^s3[an]:", "s3:", f"file:{path}" if path.startswith("/") else path)
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _open_writer(path: str) -> io.BufferedWriter:
    fs, fs_path = _resolve_file_system(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return io.BufferedWriter(
        fs.open_output_stream(fs_path, compression=None), CHUNK_BYTES
    )


def _extract_header(headers_col: str, name: str) -> Column:
    value = regexp_extract(
        headers_col, rf"(?imd)^{name}:(?:\r?\n(?=[ \t]))?[ \t]*([^\r\n]*)", 1
    )
    return nullif(rtrim(value), lit(""))


def _sha1_to_hex(digest: Column) -> Column:
    """Normalise a Base32- or hex-encoded ``sha1:...`` digest to lowercase hex."""
    digits = upper(substring(digest, 6, 40))
    base32hex = translate(
        digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    )
    groups = regexp_extract_all(base32hex, lit(".{8}"), 0)
    converted = array_join(
        transform(groups, lambda g: lpad(conv(g, 32, 16), 10, "0")), ""
    )
    return lower(
        when(digest.rlike("(?i)^sha1:[a-z2-7]{32}$"), converted).when(
            digest.rlike("(?i)^sha1:[0-9a-f]{40}$"), digits
        )
    )
