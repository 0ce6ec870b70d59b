"""Read and restore the landing directory, where upstream systems deliver CSV files.

A file is stored in its feed's directory, or at the top level if its name identifies the feed. It
may be split at line boundaries into parts whose paths encode the file name and first line number::

    <landing>/billing_dirty/site00_2026-01-09.csv
    <landing>/billing_dirty_site00_2026-01-10.csv
    <landing>/feed=billing_dirty/file=site00_2026-01-11.csv/first_line=1000001/part-0.txt
    <landing>/file=billing_dirty_site00_2026-01-12.csv,first_line=1000001,part.txt

A file's arrival time is its modification time, unless a ``landed_at=...`` directory overrides it.
Files are read in splits, so a single large file is processed by many tasks in parallel.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    first,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    timestamp_add,
    unix_micros,
    url_decode,
    when,
)

from wardmart.filesystem import find, move, touch, url
from wardmart.functions.text import matches
from wardmart.scratch import ScratchSpace
from wardmart.sources.inputs import create_file_stream_reader
from wardmart.sources.schemas import FEEDS, Feed

LINES_PER_PART = 1_000_000
# Broadcast threshold. The index for this many splits (over 100 TB of text) is a few hundred MB.
MAX_BROADCAST_SPLITS = 1_000_000
PART_KEY = ("feed", "file_name", "first_line")
# Per-feed regex matched against the full name of files outside a feed directory. Example matches:
# billing_dirty.csv, patients_master_clean.csv and billing_dirty_site00_2026-01-09.csv.gz.
FILE_NAME_PATTERNS = {
    feed.name: feed.name.replace("_", "_(.*_)?") + r"([_.].*)?" for feed in FEEDS
}
# Placeholder feed for files that match no pattern. These files are reported but not loaded.
UNMATCHED_FEED = "(unclaimed)"

_PART_PATH_PATTERN = r"\A(?:[^/]+/)?file=([^/]+)[/,]first_line=(-?\d+)[/,]"
_SAFE_NAME_PATTERN = re.compile(
    r"file=([A-Za-z0-9][\w.-]*\.csv),first_line=1", re.ASCII
)
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class NumberedLines(NamedTuple):
    """Lines with their per-file line numbers, and the feeds that have at least one line."""

    lines: DataFrame
    feeds: list[Feed]


def restore_files(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines (feed, file_name, line_no, landed_at, line_text) as landing files."""
    part_window = Window.partitionBy("part", "feed", "file").orderBy("line_no")
    partition_columns = ["feed", "file", "first_line", "landed_at"]
    (
        lines.withColumnRenamed("file_name", "file")
        .withColumn("part", floor((col("line_no") - 1) / lines_per_part))
        .withColumn("first_line", first("line_no").over(part_window))
        .withColumn("landed_at", first("landed_at").over(part_window))
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(landing_dir)
    )


def restore_flat_files(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Like :func:`restore_files`, but use a flat directory where only file names identify feeds.

    Parts after the first, and files with names unsafe for Spark or the file system, use the part
    naming format.
    """
    spark = lines.sparkSession
    with ScratchSpace(spark) as scratch:
        temp_dir = scratch.new_path()
        restore_files(lines.withColumn("feed", lit("any")), temp_dir, lines_per_part)
        touch(spark, f"{landing_dir}/_RESTORED")
        for path in find(spark, temp_dir, "*/*/*/*/part-*"):
            part = ",".join(path.split("/")[-4:-2])
            safe_name = _SAFE_NAME_PATTERN.fullmatch(part)
            move(
                spark,
                path,
                f"{landing_dir}/{safe_name[1] if safe_name else f'{part},part.txt'}",
            )


def list_files(
    spark: SparkSession,
    landing_dir: str,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> DataFrame:
    """List non-empty files (feed, file_name, size_bytes, modified_at) without reading them."""
    listing = spark.read.format("binaryFile").load(
        landing_dir, recursiveFileLookup=True
    )
    files = _select_with_source(
        listing, landing_dir, file_names, "length", "modificationTime"
    )
    return files.groupBy("feed", _parse_file_name(col("path")).alias("file_name")).agg(
        F.sum("length").alias("size_bytes"),
        F.max("modificationTime").alias("modified_at"),
    )


def read_lines(
    spark: SparkSession,
    landing_dir: str,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> DataFrame:
    """Read the lines of all landing files, as input for :func:`number_lines`."""
    return _select_line_columns(
        spark.read.text(landing_dir, recursiveFileLookup=True), landing_dir, file_names
    )


def stream_lines(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> DataFrame:
    """Like :func:`read_lines`, but stream the files as they arrive."""
    return _select_line_columns(
        create_file_stream_reader(spark, files_per_batch).text(landing_dir),
        landing_dir,
        file_names,
    )


def number_lines(
    lines: DataFrame, scratch: ScratchSpace, skip: DataFrame | None = None
) -> NumberedLines:
    """Add file_name, first_line, landed_at and line_no. ``lines`` must not have been shuffled.

    A task only knows a line's position within its own split. Offsetting it by the line counts of
    the preceding splits (one row per split) gives the line number without sorting the lines. Files
    and parts whose ``PART_KEY`` is in ``skip`` are excluded.
    """
    lines = scratch.pin(lines.withColumn("position", monotonically_increasing_id()))
    path = col("path")
    cumulative_window = Window.partitionBy("path").orderBy("split_start")
    lines_before = F.sum("size").over(cumulative_window) - col("size")
    splits = (
        lines.groupBy("feed", "path", "split_start", "modified_at")
        .agg(count("*").alias("size"), F.min("position").alias("first_position"))
        .withColumns(
            {"file_name": _parse_file_name(path), "first_line": _parse_first_line(path)}
        )
        .withColumn("landed_at", coalesce(_parse_landed_at(path), "modified_at"))
        .withColumn("shift", col("first_line") + lines_before - col("first_position"))
    )
    if skip is not None:
        splits = splits.join(skip, list(PART_KEY), "left_anti")
    splits = scratch.pin(splits)
    has_feed = (bool_or(col("feed") == feed.name) for feed in FEEDS)
    n_splits, *feed_present = splits.agg(count("*"), *has_feed).first()
    splits = splits.select(
        "path", "split_start", "file_name", "first_line", "landed_at", "shift"
    )
    if n_splits <= MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)
    numbered = (
        lines.join(splits, ["path", "split_start"])
        .withColumn("line_no", col("position") + col("shift"))
        .drop("path", "split_start", "modified_at", "position", "shift")
    )
    return NumberedLines(
        numbered, [feed for feed, found in zip(FEEDS, feed_present) if found]
    )


def _select_line_columns(
    df: DataFrame, landing_dir: str, file_names: Mapping[str, str]
) -> DataFrame:
    epoch_micros = unix_micros("_metadata.file_modification_time")
    mtime_utc = timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    return _select_with_source(
        df,
        landing_dir,
        file_names,
        col("_metadata.file_block_start").alias("split_start"),
        mtime_utc.alias("modified_at"),
        col("value").alias("line_text"),
    )


def _select_with_source(
    df: DataFrame,
    landing_dir: str,
    file_names: Mapping[str, str],
    *columns: Column | str,
) -> DataFrame:
    """Select ``columns`` from a file scan, plus the source file's ``path`` and ``feed``."""
    path = col("path")
    feeds_by_name = (
        when(matches(col("name"), pattern), feed)
        for feed, pattern in file_names.items()
    )
    feed_from_dir = when(
        isnull("name"), _parse_feed_name(substring_index(path, "/", 1))
    )
    return (
        df.select(_relative_path(df.sparkSession, landing_dir).alias("path"), *columns)
        .withColumn("name", when(~path.contains("/"), _parse_file_name(path)))
        .withColumn(
            "feed", coalesce(feed_from_dir, *feeds_by_name, lit(UNMATCHED_FEED))
        )
        .drop("name")
    )


def _relative_path(spark: SparkSession, landing_dir: str) -> Column:
    """Return the source file's URL-encoded path relative to the landing directory."""
    return substr(
        "_metadata.file_path", lit(len(url(spark, landing_dir).rstrip("/")) + 2)
    )


def _parse_feed_name(dir_name: Column) -> Column:
    # This is evaluated for every line, so skip decoding for names without escapes.
    value = substr(dir_name, lit(len("feed=") + 1))
    is_partition = dir_name.startswith("feed=")
    raw_name = when(is_partition, value).otherwise(dir_name)
    decoded_name = when(
        is_partition, _decode_partition_value(_percent_decode(value))
    ).otherwise(_percent_decode(dir_name))
    needs_decoding = dir_name.contains("%") | dir_name.endswith(_EMPTY_PARTITION_VALUE)
    return when(needs_decoding, decoded_name).otherwise(raw_name)


def _parse_file_name(path: Column) -> Column:
    name_from_part = _decode_partition_value(
        _percent_decode(regexp_extract(path, _PART_PATH_PATTERN, 1))
    )
    whole_file_name = _percent_decode(regexp_replace(path, r"\A[^/]*/", ""))
    return when(path.rlike(_PART_PATH_PATTERN), name_from_part).otherwise(
        whole_file_name
    )


def _parse_first_line(path: Column) -> Column:
    return coalesce(
        regexp_extract(path, _PART_PATH_PATTERN, 2).try_cast("bigint"), lit(1)
    )


def _parse_landed_at(path: Column) -> Column:
    partition_value = regexp_extract(path, r"/landed_at=([^/]+)/", 1)
    return _decode_partition_value(_percent_decode(partition_value)).try_cast(
        "timestamp_ntz"
    )


def _decode_partition_value(encoded: Column) -> Column:
    return _percent_decode(replace(encoded, lit(_EMPTY_PARTITION_VALUE)))


def _percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded path, treating ``+`` as a literal rather than a space."""
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
