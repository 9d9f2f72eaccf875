"""A two-level index of captures by URL.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous,
and stored as lines in compressed blocks. Each sorted partition has a sparse directory with one entry
per block, and a small table lists the partitions' key ranges. A lookup binary-searches the
partitions, then the directory, reads only the candidate blocks, and binary-searches their lines.
"""

import bisect
import functools
import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    btrim,
    col,
    concat,
    explode,
    from_json,
    greatest,
    lit,
    lower,
    regexp_extract,
    replace,
    reverse,
    split,
    struct,
    to_json,
    when,
)

from tastemill.llm.frames import count_leading, let
from tastemill.llm.warc.archives import CAPTURE_SCHEMA
from tastemill.llm.warc.records import compress_member, decompress_member
from tastemill.llm.warc.storage import Folder, resolve_folder, map_rows
from tastemill.llm.words import text_or_empty
from tastemill.plans.skew import get_shuffle_partitions

_PART_SCHEMA = pa.schema(
    {"part": pa.int32(), "first": pa.string(), "last": pa.string()}
)
_PARTS_FILE = "parts.json"

# Captures a URL's host (without `www.`), port (unless 80 or 443), path and query string.
_URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(?:80|443)?|(:\d+))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
# Upper bound for prefix scans: sorts after any character that can follow the prefix in a key.
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """The sort key of a URL: `http://www.Example.com/a/?y=1&x=2#top` has `com,example)/a?x=2&y=1`.

    Anything else is its own key in lower case, and null has the empty key.
    """

    def canonicalize(lower_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(lower_url, _URL_PATTERN, i) for i in range(1, 5)
        )
        canonical_key = concat(
            array_join(reverse(split(host, r"\.")), ","),
            port,
            lit(")/"),
            btrim(path, lit("/")),
            when(query != "", "?").otherwise(""),
            array_join(array_sort(split(query, "&")), "&"),
        )
        return when(host != "", canonical_key).otherwise(lower_url)

    return let(replace(lower(text_or_empty(url)), lit(" "), lit("%20")), canonicalize)


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in `folder`. Only the bounded `parts` table is held on the driver."""

    spark: SparkSession
    folder: Folder
    parts: list[dict]

    @classmethod
    def build(
        cls,
        captures_df: DataFrame,
        folder: Folder | str,
        block_lines: int = 1_000,
        max_parts: int = 4_096,
    ) -> "CaptureIndex":
        """Index a materialized captures table into a new `folder`, in up to `max_parts` partitions.

        The captures of one URL may span any number of blocks and partitions. Duplicate captures
        are retained, extra columns are ignored, and empty input produces an empty index.
        """
        spark = captures_df.sparkSession
        folder = resolve_folder(spark, folder)
        n_parts = min(
            max_parts,
            get_shuffle_partitions(captures_df),
            captures_df.count() // block_lines + 1,
        )

        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            part_id = TaskContext.get().partitionId()
            directory = []
            offset = 0
            block = list(itertools.islice(rows, block_lines))
            if not block:
                return
            with folder.new_file(_blocks_file_name(part_id)) as stream:
                while block:
                    lines = "\n".join(row["line"] for row in block)
                    length = stream.write(compress_member(f"{lines}\n".encode()))
                    directory.append(
                        [block[0]["key"], block[-1]["key"], offset, length]
                    )
                    block, offset = (
                        list(itertools.islice(rows, block_lines)),
                        offset + length,
                    )
            with folder.new_file(_directory_file_name(part_id)) as stream:
                stream.write(json.dumps(directory).encode())
            yield {"part": part_id, "first": directory[0][0], "last": directory[-1][1]}

        keyed_df = captures_df.select(
            url_key("url").alias("key"), *CAPTURE_SCHEMA.names
        )
        sort_cols = ["key", "date", "file", "offset"]
        sorted_df = keyed_df.repartitionByRange(
            n_parts, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        lines_df = sorted_df.select("key", to_json(struct("*")).alias("line"))
        parts = (
            map_rows(lines_df, write_partition, _PART_SCHEMA)
            .toArrow()
            .sort_by("part")
            .to_pylist()
        )
        with folder.new_file(_PARTS_FILE) as stream:
            stream.write(json.dumps(parts).encode())
        return cls(spark, folder, parts)

    @classmethod
    def open(cls, spark: SparkSession, folder: Folder | str) -> "CaptureIndex":
        """Open an index written by `build`."""
        folder = resolve_folder(spark, folder)
        with folder.open_file(_PARTS_FILE) as stream:
            return cls(spark, folder, json.loads(stream.read()))

    def lookup(self, urls_df: DataFrame, url_col: str = "url") -> DataFrame:
        """Return the captures whose `key` matches any of the URLs, each capture once."""
        keys_df = urls_df.select(url_key(url_col).alias("low")).distinct()
        return self._between(keys_df.withColumn("high", col("low")))

    def under(self, prefixes_df: DataFrame, prefix_col: str = "prefix") -> DataFrame:
        """Return the captures whose key starts with each prefix: `com,example)` matches one host,
        and `com,example,` matches its subdomains. Null prefixes are ignored."""
        keys_df = prefixes_df.select(col(prefix_col).alias("low")).dropna().distinct()
        return self._between(
            keys_df.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
        )

    def _between(self, probes: DataFrame) -> DataFrame:
        """Range-scan keys from `low` to `high`, routing each probe to every partition it overlaps."""
        parts = from_json(
            lit(json.dumps(self.parts)),
            "array<struct<part: int, first: string, last: string>>",
        )
        start = count_leading(
            parts, lambda part: part["last"] < col("low"), len(self.parts)
        )
        end = count_leading(
            parts, lambda part: part["first"] <= col("high"), len(self.parts)
        )
        part_ids = F.slice(parts, start + 1, greatest(end - start, lit(0)))["part"]
        routed_df = probes.select("low", "high", explode(part_ids).alias("part"))
        search = functools.partial(_search_parts, folder=self.folder)
        schema = CAPTURE_SCHEMA.insert(0, pa.field("key", pa.string()))
        return map_rows(routed_df.orderBy("part", "low"), search, schema)


def _blocks_file_name(part_id: int) -> str:
    return f"blocks-{part_id:06d}.jsonl.gz"


def _directory_file_name(part_id: int) -> str:
    return f"directory-{part_id:06d}.json"


def _search_parts(probes: Iterator[dict], folder: Folder) -> Iterator[dict]:
    for part_id, part_probes in itertools.groupby(probes, itemgetter("part")):
        with folder.open_file(_directory_file_name(part_id)) as stream:
            directory = json.loads(stream.read())
        with folder.open_file(_blocks_file_name(part_id)) as blocks_file:
            yield from _search_blocks(part_probes, directory, blocks_file)


def _search_blocks(
    probes: Iterator[dict], directory: list[list], blocks_file: pa.NativeFile
) -> Iterator[dict]:
    """Yield matching captures. Probes are sorted, so repeated reads of a block hit the cache."""

    @functools.lru_cache(maxsize=2)
    def read_block(offset: int, length: int) -> list[dict]:
        lines = decompress_member(blocks_file.read_at(length, offset)).splitlines()
        return [json.loads(line) for line in lines]

    def find_in_range(
        entries: list, probe: dict, min_key: itemgetter, max_key: itemgetter
    ) -> list:
        start = bisect.bisect_left(entries, probe["low"], key=max_key)
        return entries[start : bisect.bisect_right(entries, probe["high"], key=min_key)]

    get_key = itemgetter("key")
    for probe in probes:
        for _, _, offset, length in find_in_range(
            directory, probe, itemgetter(0), itemgetter(1)
        ):
            yield from find_in_range(
                read_block(offset, length), probe, get_key, get_key
            )
