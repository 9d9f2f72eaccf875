"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Spark's writers do not expose a row's byte offset, and its readers cannot fetch byte ranges, so both
go through PyArrow filesystems: a shared mount, HDFS, S3, GCS or Azure. These do not use the
session's Hadoop configuration. A filesystem that needs its own credentials or endpoint must
therefore be passed with the path, as in `Folder("bucket/crawl", S3FileSystem(role_arn=...))`.
"""

import contextlib
import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.sources import filesystem

# Rows converted to Python objects at a time. Kept small because a row may contain a whole page.
_BATCH_ROWS = 256


@dataclass(frozen=True)
class Folder:
    """A `path` in the `store` filesystem, or a URI without one. The store is serialized to tasks."""

    path: str
    store: FileSystem | None = None

    def names(self, suffix: str) -> list[str]:
        """List the file names ending in `suffix`. Return an empty list if the folder is missing."""
        store, path = self._resolved()
        entries = store.get_file_info(FileSelector(path, allow_not_found=True))
        return sorted(
            e.base_name for e in entries if e.is_file and e.base_name.endswith(suffix)
        )

    def open_file(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        store, path = self._resolved()
        return store.open_input_file(posixpath.join(path, name))

    @contextlib.contextmanager
    def new_file(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to `name` on success.

        A failed task leaves at most a hidden temp file, and concurrent attempts cannot interleave.
        """
        store, path = self._resolved()
        store.create_dir(path)
        temp_path = posixpath.join(path, f".{name}.{uuid.uuid4().hex}")
        with store.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        store.move(temp_path, posixpath.join(path, name))

    def _resolved(self) -> tuple[FileSystem, str]:
        if self.store is not None:
            return self.store, self.path
        # Hadoop uses the s3a:// connector scheme for S3 and leaves special characters unescaped.
        return FileSystem.from_uri(
            quote(self.path.replace("s3a://", "s3://", 1), safe=":/@")
        )


def resolve_folder(spark: SparkSession, folder: Folder | str) -> Folder:
    """Return a `Folder` unchanged, or build one from a string path qualified as Spark would."""
    return (
        Folder(filesystem.qualify_path(spark, folder))
        if isinstance(folder, str)
        else folder
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `func`, converting input and output in small batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        results = func(rows)
        while output_rows := list(itertools.islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
