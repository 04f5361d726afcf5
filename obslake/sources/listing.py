"""File-level I/O on the executors: listing files, reading Parquet footers, and reading and writing contents."""

import codecs
import errno
import io
import os
import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from obslake.sources import files
from obslake.sources.shipping import register_pickle_by_value
from obslake.sources.tables import create_small_dataframe

register_pickle_by_value(__name__)

_LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_FOOTER_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "written_at": pa.int64(),
        "row_count": pa.int64(),
        "stored_types": pa.map_(pa.string(), pa.string()),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {"object_key": pa.string(), "source_file": pa.string(), "body": pa.binary()}
)

# Depth of zone/year/month/day. Folders are repartitioned at each level down to here, so days are listed in parallel.
_DAY_FOLDER_DEPTH = 4
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 2**20
_HIDDEN_KEY_PATTERN = re.compile(r"(?:\A|/)[_.]")
# Raised for a file deleted while its folder was being listed, or for a broken symlink.
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ELOOP)
# Characters that Spark percent-encodes in ``_metadata.file_path``.
_URI_UNSAFE_CHARS = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


def list_objects(
    spark: SparkSession, root: str, prefix: str = "", within: Sequence[str] = ("",)
) -> DataFrame:
    """List the ``object_key``, ``size_bytes`` and ``landed_at`` of files whose key starts with ``prefix``.

    Keys and the ``within`` folders to search are relative to ``root``. No file is opened, and hidden files such
    as ``_SUCCESS`` are skipped. Spark's ``binaryFile`` source would miss empty files and load the whole listing
    into one process. Here, on local or mounted file systems, each task keeps one batch in memory regardless of
    folder size. On other file systems it keeps one folder at a time, because PyArrow cannot stream their listings.
    """
    root_uri = _to_uri(spark, root)
    schema = from_arrow_schema(_LISTING_SCHEMA)
    entries = create_small_dataframe(
        spark, [(folder, None, None, True) for folder in within], schema
    )
    start_depth = min(
        [_DAY_FOLDER_DEPTH, *(len(PurePosixPath(folder).parts) for folder in within)]
    )
    for depth in range(start_depth, _DAY_FOLDER_DEPTH + 1):
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
        entries = entries.mapInArrow(
            partial(_open_folders, root_uri, prefix, depth == _DAY_FOLDER_DEPTH), schema
        )
    return entries.where(~col("is_folder")).drop("is_folder")


def read_parquet_footers(spark: SparkSession, path: str) -> DataFrame:
    """Return ``source_file``, ``written_at``, ``row_count`` and column ``stored_types`` per file under ``path``."""
    binary_files = spark.read.format("binaryFile").load(path)
    file_metadata = binary_files.select(
        "_metadata.file_path", "path", unix_millis("modificationTime")
    )
    return file_metadata.mapInArrow(_read_footers, from_arrow_schema(_FOOTER_SCHEMA))


def read_listed_files(
    listing: DataFrame, root: str, by_line: Column | bool = False
) -> DataFrame:
    """Return the ``object_key``, ``source_file`` and full ``body`` of each listed file.

    Each file is read by the task that holds its key. Where ``by_line`` is true, the file yields one row per line
    and is never fully loaded into memory. Files named ``*.gz``, ``*.bz2`` or ``*.zst`` are decompressed.
    """
    spark = listing.sparkSession
    read = partial(_read_files, _to_uri(spark, root), files.qualify_path(spark, root))
    keys = listing.select("object_key", lit(by_line).alias("by_line"))
    return keys.mapInArrow(read, from_arrow_schema(_CONTENT_SCHEMA)).withColumn(
        "body", col("body").cast("string")
    )


def write_objects(objects: DataFrame, root: str) -> None:
    """Write each ``body`` byte for byte to ``root/object_key``. Spark's writers would append a newline."""
    contents = objects.select("object_key", col("body").cast("binary"))
    contents.mapInArrow(
        partial(_write_files, _to_uri(objects.sparkSession, root)), "files bigint"
    ).count()


def _to_uri(spark: SparkSession, path: str) -> str:
    return quote(files.qualify_path(spark, path), safe="/:@")


def _open_store(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def _open_folders(
    root_uri: str, prefix: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its entries that match or are ancestors of ``prefix``. Files pass through."""
    fs, root = _open_store(root_uri)
    root = root.rstrip("/") + "/"
    for batch in batches:
        yield batch.filter(pa.compute.invert(batch["is_folder"])).cast(_LISTING_SCHEMA)
        for folder in batch.filter(batch["is_folder"])["object_key"].to_pylist():
            entries = []
            for path, size, landed_at, is_file in _walk(fs, root + folder, recursive):
                key = path.removeprefix(root)
                matches_prefix = key.startswith(prefix) or (
                    not is_file and prefix.startswith(f"{key}/")
                )
                if matches_prefix and not _HIDDEN_KEY_PATTERN.search(key):
                    entries.append(
                        dict(
                            zip(
                                _LISTING_SCHEMA.names,
                                (key, size, landed_at, not is_file),
                            )
                        )
                    )
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)
                    entries = []
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _walk(fs: pa.fs.FileSystem, folder: str, recursive: bool) -> Iterator[tuple]:
    """Yield ``(path, size, mtime, is_file)`` for each entry, streaming the listing where possible."""
    if not isinstance(fs, pa.fs.LocalFileSystem):
        for info in fs.get_file_info(pa.fs.FileSelector(folder, recursive=recursive)):
            yield info.path, info.size, info.mtime, info.is_file
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            try:
                status = entry.stat()
            except OSError as exc:
                if exc.errno not in _NOT_FOUND_ERRNOS:
                    raise
                continue
            yield entry.path, status.st_size, datetime.fromtimestamp(
                status.st_mtime_ns / 1e9, UTC
            ), entry.is_file()
            if recursive and entry.is_dir():
                yield from _walk(fs, entry.path, recursive)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = []
        for uri, name, written_at in zip(*batch.to_pydict().values()):
            fs, path = _open_store(uri)
            with pa.parquet.ParquetFile(path, filesystem=fs) as file:
                types = [
                    (field.name, from_arrow_type(field.type).simpleString())
                    for field in file.schema_arrow
                ]
                footers.append(
                    dict(
                        zip(
                            _FOOTER_SCHEMA.names,
                            (name, written_at, file.metadata.num_rows, types),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(footers, _FOOTER_SCHEMA)


def _read_files(
    root_uri: str, root_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_store(root_uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for key, by_line in zip(*batch.to_pydict().values()):
            source_file = _URI_UNSAFE_CHARS.sub(
                lambda match: quote(match[0]), f"{root_name}/{key}"
            )
            with fs.open_input_stream(f"{root}/{key}") as file:
                for body in _iter_lines(file) if by_line else [file.read()]:
                    contents.append(
                        {"object_key": key, "source_file": source_file, "body": body}
                    )
                    buffered_bytes += len(key) + len(source_file) + len(body)
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(contents, _CONTENT_SCHEMA)
                        contents, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(contents, _CONTENT_SCHEMA)


def _iter_lines(file: pa.NativeFile) -> Iterator[bytes]:
    """Split on LF, CR or CRLF and strip a leading BOM, as a Spark scan does. Latin-1 round-trips every byte."""
    lines = (line.encode("latin-1") for line in io.TextIOWrapper(file, "latin-1"))
    first_line = next(lines, b"").removeprefix(codecs.BOM_UTF8)
    return (line.removesuffix(b"\n") for line in chain([first_line], lines) if line)


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_store(root_uri)
    for batch in batches:
        paths = [f"{root}/{key}" for key in batch["object_key"].to_pylist()]
        for folder in {path.rpartition("/")[0] for path in paths}:
            fs.create_dir(folder)
        for path, body in zip(paths, batch["body"].to_pylist()):
            with fs.open_output_stream(path, compression=None) as file:
                file.write(body)
        yield pa.record_batch({"files": [len(paths)]})
