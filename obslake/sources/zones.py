"""The raw (JSON) and processed (Parquet) zones, partitioned by ``year``, ``month`` and ``day``.

A raw file's name determines its framing. Line-delimited (*packed*) files hold one record per line and are named
``part-*`` (Spark output), ``*.jsonl`` or ``*.ndjson``. Any other file is a single, possibly multiline, record.
"""

from collections.abc import Collection, Iterable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    lit,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from obslake.errors import LakeError
from obslake.functions.documents import one_line
from obslake.functions.layout import (
    DAY_PARTITION_GLOB,
    day_folder,
    extract_partition_values,
    day_partition_path,
)
from obslake.schema import (
    DATE_PARTS,
    PROCESSED_SCHEMA,
    RAW_SCHEMA,
    with_date_partition_fields,
)
from obslake.sources import files
from obslake.sources.listing import list_objects, read_listed_files
from obslake.sources.tables import (
    file_stream_options,
    create_small_dataframe,
    modified_since,
)

WriteMode = Literal["append", "replace_days", "create"]
# Dates or relative partition paths. The paths need not represent valid dates.
Days = Iterable[date | str]

# Collectors that land one file per poll put the timestamp in the file name. Hadoop's checksummed local file system
# cannot open a name with a colon, so raw files are read without checksums. Other schemes are not affected.
RAW_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_PACKED_FILE_PATTERN = r"\Apart-|\.(jsonl|ndjson)(\.\w+)?\z"
# Compression codecs that only Spark's reader can detect by file extension and decompress.
_SPARK_CODEC_PATTERN = r"\.(deflate|snappy|lz4|(?i:gzip|zstd))\z"
# Suffix that Hadoop adds to a file while it is being uploaded.
_IN_PROGRESS_SUFFIX = "._COPYING_"
# Above this many packed files, only those large enough to split are added to the driver's file index.
_FEW_PACKED_FILES = 1_000
_SPLITTABLE_BYTES = 32 * 2**20
_FILES_PER_TASK = 50_000
_BYTES_PER_TASK = 128 * 2**20
_BODY_SCHEMA = with_date_partition_fields(StructType().add("body", "string"))
_BODY_WITH_SOURCE_SCHEMA = StructType(
    [*_BODY_SCHEMA, StructField("source_file", StringType())]
)


def write_partitioned(
    rows: DataFrame,
    path: str,
    mode: WriteMode = "append",
    file_format: str = "parquet",
    gather: bool = False,
) -> None:
    """Write ``rows`` partitioned by whichever of ``year``, ``month`` and ``day`` are present.

    ``append`` adds files without modifying existing ones. ``replace_days`` overwrites only the partitions present in
    ``rows``, which makes reruns idempotent. ``create`` fails if the directory exists. The write is rejected if readers
    would miss the rows because the directory has a different partition layout or belongs to a streaming file sink.

    Each task writes one file per day, which suits time-ordered input. ``gather`` adds a rebalance shuffle to produce
    evenly sized files instead: a small partition gets one file, and a large one is split across many tasks.
    """
    partition_cols = [name for name in DATE_PARTS if name in rows.columns]
    if mode == "replace_days" and not partition_cols:
        raise ValueError(
            "replacing days needs date columns; without them the whole folder would be replaced"
        )
    _validate_partition_layout(rows.sparkSession, path, by_day=bool(partition_cols))
    if gather:
        rows = rows.hint("rebalance", *partition_cols)
    save_mode = {
        "append": "append",
        "replace_days": "overwrite",
        "create": "errorifexists",
    }[mode]
    writer = (
        rows.write.format(file_format)
        .mode(save_mode)
        .option("partitionOverwriteMode", "dynamic")
    )
    with files.own_staging(rows.sparkSession):
        writer.partitionBy(*partition_cols).save(path)


def replace_days(rows: DataFrame, path: str, days: Collection[str]) -> None:
    """Overwrite the partitions in ``days`` with ``rows``, emptying any that get none. ``rows`` is evaluated twice."""
    write_partitioned(rows, path, "replace_days", gather=True)
    written_days = {
        partition
        for (partition,) in rows.select(day_partition_path()).distinct().collect()
    }
    for day in existing_days(rows.sparkSession, path, set(days) - written_days):
        rows.drop(*DATE_PARTS).limit(0).write.mode("overwrite").parquet(f"{path}/{day}")


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to an unpartitioned Parquet directory without a shuffle."""
    _validate_partition_layout(rows.sparkSession, path, by_day=False)
    with files.own_staging(rows.sparkSession):
        rows.write.mode("append").parquet(path)


def set_aside(rows: DataFrame, path: str) -> None:
    """Append rejected rows to ``path``. There are usually few, so they are rebalanced to avoid small files."""
    append_parquet(rows.hint("rebalance"), path)


def write_raw(records: DataFrame, path: str, mode: WriteMode = "append") -> None:
    """Write typed raw records as JSON Lines."""
    write_partitioned(records, path, mode, "json")


def write_raw_bodies(
    records: DataFrame, path: str, mode: WriteMode = "append", gather: bool = False
) -> None:
    """Write the text in ``body`` as JSON Lines without parsing it, preserving all fields and numeric precision."""
    lines_df = records.select(one_line(col("body")).alias("body"), *DATE_PARTS)
    write_partitioned(lines_df, path, mode, "text", gather)


def read_raw(
    spark: SparkSession,
    path: str,
    days: Days | None = None,
    schema: StructType = RAW_SCHEMA,
) -> DataFrame:
    """Read raw records with an explicit schema. If ``days`` is given, only those partitions are listed."""
    parsed_df = read_filled_files(spark, path, days).withColumn(
        "record", from_json("body", schema)
    )
    return parsed_df.select("record.*", *DATE_PARTS)


def read_day(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read the raw records in one day partition. The result is empty if the partition does not exist."""
    return read_raw(spark, path, [day])


def read_raw_bodies(
    spark: SparkSession,
    path: str,
    days: Days | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read unparsed raw records as ``body``, the date columns and ``source_file``. An empty file is an empty record.

    Spark's reader indexes every input file on the driver, which does not scale to a zone of many small files. It is
    therefore used only for packed files, and only for the large ones when there are many. The remaining files are
    listed and read on the executors.

    The zone is listed up to four times unless the caller passes a cached :func:`list_day_objects` as ``listing``.
    """
    days = existing_days(spark, path, days)
    listing = (
        list_day_objects(spark, path, days)
        if listing is None
        else listing.filter(col("day_folder").isin(days))
    )
    return _read_listed_records(listing, path).unionByName(
        empty_file_records(listing, path)
    )


def read_filled_files(
    spark: SparkSession, path: str, days: Days | None = None, since: int | None = None
) -> DataFrame:
    """Like :func:`read_raw_bodies`, but skip empty files and, if ``since`` is given, files modified before it.

    This is a plain file scan: date filters prune partitions, and the driver holds the file listing for ``days``.
    """
    return _scan(spark, path, day_folders(spark, path, days), since)


def empty_file_records(listing: DataFrame, path: str) -> DataFrame:
    """Return a record for each zero-byte, non-packed file. Spark skips these failed uploads, but they must be reported."""
    source_file = concat(
        lit(files.qualify_path(listing.sparkSession, path) + "/"), "object_key"
    )
    columns = {
        "body": lit(""),
        **extract_partition_values("object_key"),
        "source_file": source_file,
    }
    is_single_record = ~substring_index("object_key", "/", -1).rlike(
        _PACKED_FILE_PATTERN
    )
    return (
        listing.filter((col("size_bytes") == 0) & is_single_record)
        .withColumns(columns)
        .select(*columns)
    )


def list_day_objects(
    spark: SparkSession, path: str, days: Days | None = None
) -> DataFrame:
    """List a zone's day partitions with :func:`list_objects` and add each file's ``day_folder``."""
    listing = list_objects(spark, path, within=existing_days(spark, path, days))
    return listing.withColumn(
        "day_folder", substring_index("object_key", "/", len(DATE_PARTS))
    )


def read_objects(spark: SparkSession, root: str, zone: str = "raw") -> DataFrame:
    """Read a zone with one file per poll, returning each file as a row of the exchange table ``raw_objects``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **RAW_FILE_OPTIONS
    )
    non_empty_df = reader.load(f"{root}/{zone}").select(
        substr("path", lit(len(files.qualify_path(spark, root).rstrip("/")) + 2)).alias(
            "object_key"
        ),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )
    empty_files_df = list_objects(spark, root, within=[zone]).filter("size_bytes = 0")
    return non_empty_df.unionByName(
        empty_files_df.select("object_key", "landed_at", lit("").alias("body"))
    )


def stream_raw_bodies(
    spark: SparkSession, path: str, scheduled: bool = False
) -> DataFrame:
    """Streaming equivalent of :func:`read_filled_files`. The zone may initially be empty."""
    options = file_stream_options(scheduled) | RAW_FILE_OPTIONS
    reader = spark.readStream.schema(_BODY_SCHEMA).options(basePath=path, **options)
    return _combine_scans(
        *(
            reader.text(f"{path}/{DAY_PARTITION_GLOB}", wholetext=wholetext)
            for wholetext in (False, True)
        )
    )


def stream_processed(
    spark: SparkSession, path: str, scheduled: bool = False
) -> DataFrame:
    """Stream new files from a processed zone, partitioned or not. Files replaced before they are read are skipped."""
    files.make_folders(spark, path)
    reader = spark.readStream.schema(PROCESSED_SCHEMA).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return reader.options(**file_stream_options(scheduled)).parquet(path)


def is_date_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether the zone is partitioned by date."""
    return files.last_glob_match(spark, f"{path}/year=*") is not None


def has_unpartitioned_files(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Parquet files outside any partition."""
    return files.last_glob_match(spark, f"{path}/*.parquet") is not None


def scan_processed(spark: SparkSession, path: str, by_day: bool = False) -> DataFrame:
    """Read the processed zone in place: the six observation columns, plus the date columns if ``by_day`` is set."""
    schema = (
        with_date_partition_fields(PROCESSED_SCHEMA) if by_day else PROCESSED_SCHEMA
    )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def day_folders(spark: SparkSession, path: str, days: Days | None = None) -> list[str]:
    """List a zone's partition directories for ``days`` or all days, ignoring unrelated and non-zero-padded ones."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no zone at {path}")
    patterns = (
        [DAY_PARTITION_GLOB]
        if days is None
        else {day_folder(day) if isinstance(day, date) else day for day in days}
    )
    return [
        directory
        for pattern in sorted(patterns)
        for directory in files.glob_paths(spark, f"{path}/{pattern}")
    ]


def existing_days(
    spark: SparkSession, path: str, days: Days | None = None
) -> list[str]:
    """Return :func:`day_folders` as paths relative to the zone."""
    return [
        "/".join(directory.split("/")[-len(DATE_PARTS) :])
        for directory in day_folders(spark, path, days)
    ]


def _validate_partition_layout(spark: SparkSession, path: str, by_day: bool) -> None:
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise LakeError(
            f"{path} belongs to a streaming file sink, whose readers would not see these rows"
        )
    if (
        has_unpartitioned_files(spark, path)
        if by_day
        else is_date_partitioned(spark, path)
    ):
        raise LakeError(
            f"{path} is laid out {'without' if by_day else 'in'} date folders; mixing both would hide rows"
        )


def _read_listed_records(listing: DataFrame, path: str) -> DataFrame:
    """Read the non-empty files in ``listing``. Only per-day totals and the paths to scan are collected to the driver."""
    spark = listing.sparkSession
    file_name = substring_index("object_key", "/", -1)
    needs_scan = file_name.rlike(_SPARK_CODEC_PATTERN) | (
        file_name.rlike(_PACKED_FILE_PATTERN) & (col("size_bytes") >= _SPLITTABLE_BYTES)
    )
    kind = (
        when(needs_scan, "needs_scan")
        .when(file_name.rlike(_PACKED_FILE_PATTERN), "packed")
        .otherwise("single")
    )
    uploaded_df = listing.filter(~file_name.endswith(_IN_PROGRESS_SUFFIX)).withColumn(
        "kind", kind
    )
    aggregations = count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    groups = uploaded_df.groupBy("day_folder", "kind").agg(*aggregations).collect()

    has_few_packed_files = (
        sum(group.files for group in groups if group.kind == "packed")
        <= _FEW_PACKED_FILES
    )
    scan_kinds = ["needs_scan", "packed"] if has_few_packed_files else ["needs_scan"]
    remaining_groups = [group for group in groups if group.kind not in scan_kinds]
    scan_days = {group.day_folder for group in groups if group.kind in scan_kinds}
    mixed_days = scan_days & {group.day_folder for group in remaining_groups}
    scan_keys = scan_days - mixed_days
    if mixed_days:
        scan_files_df = uploaded_df.filter(
            col("kind").isin(scan_kinds) & col("day_folder").isin(mixed_days)
        )
        scan_keys |= {key for (key,) in scan_files_df.select("object_key").collect()}

    zone = files.qualify_path(spark, path)
    records = _scan(spark, path, sorted(f"{zone}/{key}" for key in scan_keys))
    if remaining_groups:
        estimated_tasks = sum(
            group.files / _FILES_PER_TASK + group.size_bytes / _BYTES_PER_TASK
            for group in remaining_groups
        )
        remaining_df = uploaded_df.filter(
            ~col("kind").isin(scan_kinds) & (col("size_bytes") > 0)
        )
        remaining_df = remaining_df.repartition(
            max(spark.sparkContext.defaultParallelism, int(estimated_tasks)),
            "object_key",
        )
        contents_df = read_listed_files(
            remaining_df, path, by_line=col("kind") == "packed"
        ).withColumns(extract_partition_values("object_key"))
        records = records.unionByName(contents_df.drop("object_key"))
    return records


def _scan(
    spark: SparkSession, zone: str, paths: list[str], since: int | None = None
) -> DataFrame:
    """Read files or directories of a zone with Spark's reader. ``paths`` are treated as literals, not globs."""
    if not paths:
        return create_small_dataframe(spark, [], _BODY_WITH_SOURCE_SCHEMA)
    reader = spark.read.schema(_BODY_SCHEMA).options(
        basePath=zone, __globPaths__=False, **RAW_FILE_OPTIONS
    )
    return _combine_scans(
        *(
            reader.text(paths, wholetext=wholetext).filter(modified_since(since))
            for wholetext in (False, True)
        )
    )


def _combine_scans(by_line: DataFrame, by_file: DataFrame) -> DataFrame:
    """Union packed files from the line scan with all other files from the whole-file scan.

    Spark pushes these filters down to the file listing, so each file is opened only once.
    """
    is_packed = col("_metadata.file_name").rlike(_PACKED_FILE_PATTERN)
    columns = [*_BODY_SCHEMA.names, col("_metadata.file_path").alias("source_file")]
    return (
        by_line.filter(is_packed)
        .select(columns)
        .union(by_file.filter(~is_packed).select(columns))
    )
