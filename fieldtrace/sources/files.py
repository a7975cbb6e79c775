"""Binary I/O on shared storage from within tasks, using Spark-style paths."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_local_path(path: str) -> str | None:
    """Convert `path` to a local filesystem path, or return None if it is a remote URI."""
    if path.startswith("file:"):
        return "/" + path.removeprefix("file:").lstrip("/")
    return None if "://" in path else path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so tasks can safely fail or retry."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def with_inspection_results(
    files: DataFrame, inspect: Callable[[dict], dict], result_ddl: str
) -> DataFrame:
    """Add or replace the `result_ddl` columns with `inspect(row)`; missing keys become null."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_schema = StructType(
        [field for field in files.schema if field.name not in result_schema.names]
    )

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                list(map(inspect, batch.to_pylist())), arrow_schema
            )
            columns = batch.select(passthrough_schema.names).columns + results.columns
            yield pa.record_batch(
                columns, passthrough_schema.names + result_schema.names
            )

    return files.mapInArrow(
        inspect_batches, StructType([*passthrough_schema, *result_schema])
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    local_path = to_local_path(path)
    if local_path:
        return LocalFileSystem(), local_path
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
