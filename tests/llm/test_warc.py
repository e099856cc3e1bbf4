"""WARC reader and writer tests. All pages and archives, valid or corrupt, are synthetic."""

import gzip
import io
import tracemalloc
from hashlib import sha1

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from tapstand.llm import jobs, warc
from tapstand.llm.warc_format import read_chunks, write_record
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import sort_rows, rows, table

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"

THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:a>\r\ncontent-length: 3\r\n"
    b"WARC-Payload-Digest: sha1:a9993e364706816aba3e25717850c26c9cd0d89d\r\n\r\nabc\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Length: 22\r\n"
    b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
    b"Content-Type: application/http\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabd\r\n\r\n"
)


def read_files(spark, directory, **files):
    for name, content in files.items():
        (directory / name).write_bytes(content)
    paths = [(str(directory / name),) for name in files]
    return warc.list_records(
        warc.read_warc(table(spark, "path string", *paths, *paths, (None,)))
    )


def test_chunks_reassemble_payload_and_report_running_digest(spark, tmp_path):
    payloads = [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD, "é" * 3500, "x" * 2000]
    pages = table(
        spark, SCHEMA, *[(i, "http://a.example", p) for i, p in enumerate(payloads)]
    )
    archives = warc.write_warc(
        pages, str(tmp_path / "my 100% crawl"), archive_bytes=900
    )
    assert archives.count() > 3 and archives.agg(F.sum("n_pages")).first()[0] == len(
        payloads
    )

    chunks = warc.read_warc(archives, chunk_bytes=1000).withColumn(
        "id", warc.key_of("record_id")
    )
    buffers = dict.fromkeys(range(len(payloads)), b"")
    for chunk in chunks.dropna(subset="id").orderBy("chunk_no").collect():
        assert len(buffers[chunk.id]) == 1000 * chunk.chunk_no
        buffers[chunk.id] = data = buffers[chunk.id] + chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(data),
            sha1(data).hexdigest(),
        )
        assert chunk.is_last == (data == (payloads[chunk.id] or "").encode())
    assert [data.decode() for data in buffers.values()] == [
        text or "" for text in payloads
    ]


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_largest_key(
    spark, tmp_path, any_size
):
    large, small = "é" * 500, "x" * 999
    pages = {
        -3: large,
        9: large,
        4: large,
        5: small,
        6: small,
        7: None,
        8: "",
        1: "y" * 3_000_000,
    }
    pages_df = table(spark, SCHEMA, *[(key, None, html) for key, html in pages.items()])
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for key, html in pages.items():
        data = (html or "").encode()
        type_and_ref = ("revisit", 9) if key in (-3, 4) else ("response", None)
        expected.append(
            (
                key,
                len(data),
                sha1(data).hexdigest(),
                *type_and_ref,
                3 if key == 1 else 1,
            )
        )
    assert rows(jobs.warc_round_trip(spark, str(tmp_path))) == sort_rows(expected)


def test_handles_null_keys_duplicates_unsafe_urls_and_conflicting_columns(
    spark, tmp_path
):
    pages = [
        (None, None, "ab"),
        *[(2, "http://a.example/a b\r\nWARC-Type: x", "ab")] * 2,
    ]
    df = table(spark, SCHEMA, *pages).withColumns({"digest": lit(1), "key": lit(2)})
    archives = warc.write_warc(df, str(tmp_path), min_revisit_bytes=1)
    records = warc.list_records(warc.read_warc(archives)).filter(
        "record_type != 'warcinfo'"
    )
    result = records.select(*map(warc.key_of, ["record_id", "refers_to"]), "target_uri")
    escaped = "http://a.example/a%20b%0D%0AWARC-Type:%20x"
    assert rows(result) == [(2, None, escaped)] * 2 + [(None, 2, "about:blank")]


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_warc(table(spark, SCHEMA), str(tmp_path))
    assert archives.collect() == warc.read_warc(archives).collect() == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path, pack):
    records = read_files(spark, tmp_path, crawl=pack(THIRD_PARTY_ARCHIVE), empty=b"")
    result = records.select(
        "record_id", "record_type", "payload_bytes", "digest_matches", "error"
    )
    expected = [
        ("<urn:a>", "resource", 3, True, None),
        ("<urn:b>", "response", 3, False, None),
    ]
    assert rows(result) == expected


def test_corrupt_file_yields_earlier_records_and_reports_error(spark, tmp_path):
    first = THIRD_PARTY_ARCHIVE[: THIRD_PARTY_ARCHIVE.rindex(b"WARC/1.0")]
    truncated = gzip.compress(first) + gzip.compress(first)[:30]
    records = read_files(
        spark,
        tmp_path,
        cut=THIRD_PARTY_ARCHIVE[:-6],
        junk=first + b"junk",
        torn=truncated,
    )
    validity_df = records.select("record_no", isnull("error"))
    assert rows(validity_df) == [(0, True)] * 3 + [(1, False)] * 3


def test_large_record_round_trips_with_bounded_memory():
    payload = bytes(100_000_000)
    archive = io.BytesIO()
    tracemalloc.start()
    write_record(archive, {"WARC-Type": "resource"}, b"", memoryview(payload))
    archive.seek(0)
    digests = [chunk.digest_so_far for chunk in read_chunks(archive)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert digests[-1] == sha1(payload).hexdigest() and peak < 10_000_000
