"""Write pages to WARC archives, scan archives for records, and read records by offset.

A *capture* is the index entry for one record: its `url`, `date`, `file`, `offset` and `length`.
"""

import itertools
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    sha2,
    struct,
    unhex,
)

from tastemill.llm.frames import (
    deduplicate_by_id,
    unique_column_name,
    with_group_aggregates,
)
from tastemill.llm.warc import records
from tastemill.llm.warc.storage import Folder, resolve_folder, map_rows
from tastemill.llm.words import text_or_empty
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import hash_shard, get_shuffle_partitions, repartition_by_keys

CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_ARCHIVE_SUFFIX = ".warc.gz"
# Requested records in the same byte range of this size are read sequentially by one task.
_READ_RANGE_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: Folder | str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to `folder` and return the captures.

    `folder` must not already contain archives. The payload is the UTF-8 encoded HTML. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    stored as a response record, and the others as revisit records that refer to it. Each task
    writes its own files, and retries are idempotent, producing the same file names and bytes.

    Null HTML becomes an empty payload, and pages are never truncated. A page without a URL is
    stored under `urn:page:<id>`. Rows with a null id are dropped, and the rest are deduplicated by
    id, keeping the greatest HTML. Other columns are ignored, and an empty input writes nothing.
    """
    folder = resolve_folder(pages.sparkSession, folder)
    if folder.names(_ARCHIVE_SUFFIX):
        raise FileExistsError(f"{folder.path} already holds archives")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("id"),
        text_or_empty(url_col).alias("url"),
        coalesce(col(html_col).cast("binary"), lit(b"")).alias("payload"),
    )
    pages = deduplicate_by_id(pages, "id", "payload")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            file_name = f"pages-{first_row['id']:020d}{_ARCHIVE_SUFFIX}"
            with folder.new_file(file_name) as stream:
                offset = stream.write(
                    records.compress_member(records.build_info_record(file_name, date))
                )
                for row in itertools.chain([first_row], rows):
                    capture, member = _serialize_page(row, date)
                    yield {
                        **capture,
                        "file": file_name,
                        "offset": offset,
                        "length": len(member),
                    }
                    offset += stream.write(member)
                    if offset >= max_file_bytes:
                        break

    with_originals = pages.join(
        materialize(_find_revisits(pages, min_revisit_bytes)), "id", "left"
    )
    return materialize(
        map_rows(
            with_originals.sortWithinPartitions("id"), write_partition, CAPTURE_SCHEMA
        )
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `id` of each page with a duplicate payload, and its `original`'s id and URL."""
    digests = pages.filter(F.length("payload") >= min_bytes).select(
        "id", "url", unhex(sha2("payload", 256)).alias("digest")
    )
    original = F.max(struct("id", "url"))
    with_originals = with_group_aggregates(
        materialize(digests), "digest", "id", original=original
    )
    return with_originals.filter("id != original.id").select("id", "original")


def _serialize_page(row: dict, date: str) -> tuple[dict, bytes]:
    uri = records.target_uri(row["url"], row["id"])
    original = row["original"]
    if original is not None:
        original = original["id"], records.target_uri(original["url"], original["id"])
    record = records.build_page_record(row["id"], uri, date, row["payload"], original)
    record_type = "response" if original is None else "revisit"
    return {
        "url": uri,
        "date": date,
        "record_type": record_type,
    }, records.compress_member(record)


def scan_archives(spark: SparkSession, folder: Folder | str) -> DataFrame:
    """Return the captures of all response and revisit records in a folder of `.warc.gz` files,
    including files written by other tools. Files are streamed one record at a time, and a corrupt
    record raises an error."""
    folder = resolve_folder(spark, folder)
    files = spark.createDataFrame(
        pa.table({"file": pa.array(folder.names(_ARCHIVE_SUFFIX), pa.string())})
    )

    def scan_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with folder.open_file(row["file"]) as stream:
                for offset, length, record in records.members(stream):
                    fields = records.parse_record(record)
                    if fields["record_type"] in ("response", "revisit"):
                        yield {**fields, **row, "offset": offset, "length": length}

    return map_rows(repartition_by_keys(files, "file"), scan_partition, CAPTURE_SCHEMA)


def read_records(captures: DataFrame, folder: Folder | str) -> DataFrame:
    """Fetch each capture's record with a single range read and verify its digest.

    The result has `page_id`, `url`, `date`, `record_type`, `payload_bytes`, `payload_digest` and
    `payload`. A revisit record has the size and digest of the full payload but not its content;
    `refers_to` identifies the page that stores it. Duplicate captures are each read separately.
    """
    folder = resolve_folder(captures.sparkSession, folder)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file_name, file_rows in itertools.groupby(rows, itemgetter("file")):
            with folder.open_file(file_name) as archive:
                for row in file_rows:
                    member = archive.read_at(row["length"], row["offset"])
                    yield records.parse_record(records.decompress_member(member))

    locations = captures.select("file", "offset", "length")
    partitioned = repartition_by_keys(
        locations, "file", floor(col("offset") / _READ_RANGE_BYTES)
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def resolve_revisit_payloads(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a response with the same digest, if the materialized
    input `records_df` has one. The join is salted to avoid skew on heavily duplicated payloads.
    """
    has_payload = col("payload").isNotNull()
    salt_col = unique_column_name(records_df)
    salt = hash_shard(lit(get_shuffle_partitions(records_df)), "page_id", "url", "date")
    revisits = (
        records_df.filter(~has_payload).drop("payload").withColumn(salt_col, salt)
    )
    salts_by_digest = revisits.groupBy("payload_digest").agg(
        collect_set(salt_col).alias(salt_col)
    )
    salted_payloads = materialize(
        records_df.filter(has_payload)
        .select("payload_digest", "payload")
        .dropDuplicates(["payload_digest"])
        .join(salts_by_digest, "payload_digest")
        .withColumn(salt_col, explode(salt_col))
    )
    resolved_revisits = revisits.join(
        salted_payloads, ["payload_digest", salt_col], "left"
    ).drop(salt_col)
    return records_df.filter(has_payload).unionByName(resolved_revisits)
