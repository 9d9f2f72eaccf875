"""Tests for writing, indexing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import spark_partition_id

from tastemill.llm.warc import archives, records
from tastemill.llm.warc.index import CaptureIndex, url_key
from tastemill.llm.warc.storage import Folder
from tastemill.plans.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (
        n,
        f"http://s{n % 7}.example.com/{n}" if n % 3 else "http://hot.example/",
        f"<p>é {n % 250}",
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("with space"))
    pages = spark.createDataFrame(PAGES, SCHEMA)
    return folder, archives.write_archives(pages, folder, max_file_bytes=8_000)


def test_records_round_trip_and_revisits_are_resolved(archive):
    folder, captures = archive
    fetched = materialize(archives.read_records(captures, folder))
    last_id_by_html = {html: n for n, _, html in PAGES}
    expected = [
        (
            n,
            url,
            html.encode(),
            last_id_by_html[html] if last_id_by_html[html] > n else None,
        )
        for n, url, html in PAGES
    ]
    resolved = archives.resolve_revisit_payloads(fetched)
    assert_rows_equal(
        resolved.select("page_id", "url", "payload", "refers_to"), expected
    )
    assert fetched.filter("payload IS NOT NULL").count() == 250


def test_skewed_revisits_are_resolved_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    constant_cols = [f"'same' AS {name}" for name in ("url", "date", "payload_digest")]
    fetched = spark.range(800).selectExpr(
        "id AS page_id", *constant_cols, "if(id < 2, X'01', NULL) payload"
    )
    resolved = archives.resolve_revisit_payloads(materialize(fetched)).filter(
        "payload = X'01'"
    )
    partition_sizes = [
        n for _, n in resolved.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_writes_standard_warc_files_and_scan_matches_captures(spark, archive):
    folder, captures = archive
    files = list(Path(folder).iterdir())
    assert len(files) > 20 and all(file.name.endswith(".warc.gz") for file in files)
    assert gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    assert_rows_equal(archives.scan_archives(spark, folder), captures)
    with pytest.raises(FileExistsError):
        archives.write_archives(spark.createDataFrame(PAGES, SCHEMA), folder)


def test_lookups_span_index_blocks_and_parts(spark, archive, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captures = archive[1]
    CaptureIndex.build(captures, str(tmp_path), block_lines=7)
    index = CaptureIndex.open(spark, str(tmp_path))
    assert sum(part["last"] == "example,hot)/" for part in index.parts) > 1

    lookup_urls = [
        "https://www.HOT.example",
        "http://hot.example/#a",
        "http://s1.example.com/1/",
        None,
    ]
    urls = spark.createDataFrame(
        [(url,) for url in [*lookup_urls, "http://a/", "http://zz/"]], ["url"]
    )
    expected = captures.filter(
        "url IN ('http://hot.example/', 'http://s1.example.com/1')"
    )
    assert_rows_equal(index.lookup(urls).drop("key"), expected)
    assert_rows_equal(index.lookup(captures).drop("key"), captures)
    prefix_matches = index.under(
        spark.createDataFrame([("com,example,s2)",), (None,)], ["prefix"])
    )
    assert_rows_equal(
        prefix_matches.drop("key"), captures.filter("url LIKE 'http://s2.%'")
    )


def test_archives_and_index_support_custom_filesystem(spark, tmp_path):
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    crawl_folder = Folder("crawl", filesystem)
    index_folder = Folder("index", filesystem)
    captures = archives.write_archives(
        spark.createDataFrame(PAGES, SCHEMA), crawl_folder
    )
    CaptureIndex.build(
        archives.scan_archives(spark, crawl_folder),
        index_folder,
        block_lines=7,
        max_parts=3,
    )
    index = CaptureIndex.open(spark, index_folder)
    fetched = archives.read_records(index.lookup(captures), crawl_folder)
    assert_rows_equal(fetched.select("page_id", "url"), [page[:2] for page in PAGES])
    assert len(index.parts) == 3 and list(tmp_path.glob("crawl/*.warc.gz"))
    with pytest.raises(FileExistsError):
        archives.write_archives(spark.createDataFrame(PAGES, SCHEMA), crawl_folder)


def test_indexes_and_reads_third_party_archive(spark, tmp_path):
    """Read WARC 1.0 with request and metadata records, bracketed URIs and no digests or IDs."""

    def make_gzip_member(
        record_type: str, url: str, content_type: str, block: bytes
    ) -> bytes:
        header = (
            f"WARC/1.0\r\ncontent-length: {len(block)}\r\nWARC-Target-URI: <{url}>\r\n"
            f"WARC-Type: {record_type}\r\nWARC-Date: 2019-05-06T07:08:09Z\r\n"
            f"Content-Type: {content_type}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    bodies = {
        "http://b.example/": b"<p>one\r\n\r\ntwo",
        "http://a.example/x": bytes(range(256)),
    }
    with open(tmp_path / "other.warc.gz", "wb") as file:
        for url, body in bodies.items():
            file.write(
                make_gzip_member(
                    "request", url, "application/http", b"GET / HTTP/1.0\r\n\r\n"
                )
            )
            file.write(
                make_gzip_member(
                    "response", url, "application/http", b"HTTP/1.0 200\r\n\r\n" + body
                )
            )
            file.write(
                make_gzip_member(
                    "metadata", url, "application/warc-fields", b"hops: 1\r\n"
                )
            )
    index = CaptureIndex.build(
        archives.scan_archives(spark, str(tmp_path)), f"{tmp_path}/index"
    )
    captures = index.lookup(spark.createDataFrame([(url,) for url in bodies], ["url"]))
    assert_rows_equal(
        archives.read_records(captures, str(tmp_path))["url", "payload"], bodies.items()
    )


def test_url_keys(spark):
    expected = {
        "http://www.Example.com/a/?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "https://user@blog.example.org:443": "org,example,blog)/",
        "http://example.org:8080/a b": "org,example:8080)/a%20b",
        "urn:page:7": "urn:page:7",
        None: "",
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key("url")).collect()) == expected


def test_handles_edge_case_rows_and_min_revisit_bytes(spark, tmp_path):
    rows = make_edge_case_rows()["pages"]
    pages = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0], (None, "u", "x")], SCHEMA)
    )
    captures = archives.write_archives(pages, str(tmp_path), min_revisit_bytes=1)
    actual = archives.read_records(captures, str(tmp_path))[
        "page_id", "record_type", "payload"
    ]
    expected = [(n, "response", (html or "").encode()) for n, _, html in rows[1:]]
    assert_rows_equal(actual, [(1, "revisit", None), *expected])


def test_rejects_corrupt_and_truncated_records():
    # The record is corrupted on purpose.
    record = records.build_page_record(
        1, "http://a/", "2020-01-01T00:00:00Z", b"payload", None
    )
    with pytest.raises(ValueError, match="damaged"):
        records.parse_record(record.replace(b"\npayload", b"\nPAYLOAD"))
    with pytest.raises(ValueError, match="one WARC record"):
        records.parse_record(record[:-6])
    with pytest.raises(ValueError, match="ends inside"):
        list(records.members(io.BytesIO(records.compress_member(record)[:-5])))
