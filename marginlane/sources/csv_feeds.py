"""Read feeds that arrive as CSV files, every column as text.

Files of one feed may list their columns in different orders, or lack some. They
are grouped by header line, each group is one scan with an explicit schema, and
the groups are put together by column name.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlane.operators.drift import header_names


# Tasks carry the functions of this module with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADERS = "file_path string, line string"
READ_AT_ONCE = 1 << 16


def decoded(path: Column) -> Column:
    """A path or file name of a row's metadata, which escapes blanks and other characters."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def opened(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark gives it, and the path there."""
    path = re.sub("^file:/+", "file:///", path)
    return FileSystem.from_uri(quote(path, safe=":/@"))


def read_first_line(path: str) -> str:
    """The text before the first line break, without reading much beyond it."""
    system, place = opened(path)
    line = b""
    with system.open_input_stream(place) as file:
        while b"\n" not in line and (more := file.read(READ_AT_ONCE)):
            line += more
    return line.split(b"\n")[0].decode("utf-8", "replace")


def first_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file_path`` and first ``line`` of every file, however long the files are.

    Tasks open the files themselves, so the cost doesn't grow with their length.
    Where the store can only be read by Spark, the files are scanned as text.
    """
    files = spark.read.format("binaryFile").load(paths).select("path")  # their contents aren't read
    some = files.first()
    try:
        if some is not None:
            opened(some["path"])
    except (ValueError, OSError, NotImplementedError):
        lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start")
        # lines of a block keep their order, so the first of block 0 has the least id
        lines = lines.where("file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
        return lines.groupBy(decoded(F.col("file_path")).alias("file_path")).agg(F.min_by("value", "at").alias("line"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"file_path": batch["path"], "line": [read_first_line(p) for p in batch["path"]]})

    return files.mapInPandas(read, HEADERS).where("line <> ''")


def files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[tuple[list[str], list[str]]]:
    """Column names and files of each different header; the driver receives file names only."""
    names = F.transform(header_names(F.col("line")), lambda n: F.regexp_replace(n, r"\s*-\s*", "_"))
    found = first_lines(spark, paths).select("file_path", names.alias("names"))
    found = found.groupBy("names").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return [(r.names, r.files) for r in found.orderBy("names").collect()]


def distinct_names(names: Sequence[str]) -> list[str]:
    """The names; one that comes again gets its position as a suffix."""
    return [n if n and n not in names[:i] else f"{n}_{i + 1}" for i, n in enumerate(names)]


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add ``source_row``, the number of each row in its file, from row counts per block."""
    rows = rows.withColumn("_at", F.monotonically_increasing_id())
    blocks = rows.groupBy("_path", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return rows.join(blocks, ["_path", "_block"]).withColumn("source_row", F.col("_at") - F.col("_first") + F.col("_before") + 1)


def read_csv_feed(
    spark: SparkSession, paths: str | Sequence[str], types: Mapping[str, str] | None = None, multi_line: bool = False, empty: str | None = ""
) -> DataFrame:
    """All rows of the CSV files under ``paths``, with the lineage columns of a feed.

    Column names are trimmed, in lower case and with underscores for hyphens. An
    empty cell is ``empty``, which may be None; a column that a file lacks is null. Files
    without their own ``source_row``, ``_source_file`` or ``_loaded_at`` get the
    row's number, the file's name and its time of change. ``types`` names the
    columns that are no text; cells that don't fit are null. Set ``multi_line``
    if quoted cells hold line breaks; such files aren't split.
    """
    types = {"source_row": "bigint", "_loaded_at": "timestamp_ntz", **(types or {})}
    parts = []
    for header, files in files_by_header(spark, paths):
        names = distinct_names(header)
        rows = spark.read.csv(files, schema=", ".join(f"`{n}` string" for n in names), header=True, escape='"', multiLine=multi_line)
        rows = rows.select(
            *(F.when(F.coalesce(f"`{n}`", F.lit("")) == "", F.lit(empty).cast("string")).otherwise(F.col(f"`{n}`")).alias(n) for n in names),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_changed"),
        )
        lineage = {"_source_file": decoded(F.element_at(F.split("_path", "/"), -1)), "_loaded_at": F.col("_changed").cast("timestamp_ntz")}
        if "source_row" not in names:
            rows = with_row_numbers(rows)
            lineage["source_row"] = F.col("source_row")
        added = [c.alias(n) for n, c in lineage.items() if n not in names]
        typed = [F.col(f"`{n}`").try_cast(types[n]).alias(n) if n in types else F.col(f"`{n}`") for n in names]
        parts.append(rows.select(*typed, *added))
    if not parts:
        raise ValueError(f"no CSV file with a header in {paths}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def land_csv_feed(spark: SparkSession, paths: str | Sequence[str], data_dir: str, name: str, **options) -> None:
    """Add CSV files to the feed table ``name`` of a data folder, where all jobs find them.

    Files landed again add their lines again; the jobs count each source line once.
    """
    read_csv_feed(spark, paths, **options).write.mode("append").parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
