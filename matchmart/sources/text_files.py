"""Readers for exported text files, from a directory or a Parquet archive of one.

``file_name`` is relative to the directory, so files in different subdirectories never collide.
A path ending in ``.parquet`` is an archive: it holds the same rows that reading the directory
would produce, and avoids the overhead of millions of small files.
"""

import re
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.joins import union_by_name, anti_join
from matchmart.schemas import FILE_BODY_SCHEMA, FILE_LINE_SCHEMA
from matchmart.sources.file_streams import file_stream
from matchmart.storage.files import HadoopDirectory
from matchmart.storage.scratch import materialize

RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": True}


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _get_relative_path(
    spark: SparkSession, path: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each file's path relative to the directory prefix of ``path`` before any wildcard."""
    literal_prefix = re.split(
        r"[*?\[{]", unquote(urlsplit(HadoopDirectory(spark, path).uri()).path) + "/"
    )[0]
    prefix_pattern = rf"^[^/]*(//[^/]*)?+(/[^/]+){{0,{literal_prefix.count('/') - 1}}}/"
    encoded_path = replace(
        regexp_replace(uri_col, prefix_pattern, ""), lit("+"), lit("%2B")
    )
    return url_decode(encoded_path).alias("file_name")


def _select_file_bodies(text_df: DataFrame, path: str) -> DataFrame:
    return text_df.select(
        _get_relative_path(text_df.sparkSession, path), col("value").alias("body")
    )


def _find_empty_files(
    text_df: DataFrame, non_empty_df: DataFrame, path: str
) -> DataFrame:
    """Find empty files using Spark's input file listing, since scans skip them."""
    spark = text_df.sparkSession
    input_files_df = spark.createDataFrame(
        pa.table({"uri": pa.array(text_df.inputFiles(), pa.string())})
    )
    file_names_df = input_files_df.select(_get_relative_path(spark, path, "uri"))
    return anti_join(file_names_df, non_empty_df, ["file_name"])


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a row of ``file_name`` and ``body``. Empty files have a null body."""
    if _is_parquet_path(path):
        return spark.read.schema(FILE_BODY_SCHEMA).parquet(path)
    text_df = spark.read.text(path, wholetext=True, **RECURSIVE_LOOKUP_OPTIONS)
    binary_df = spark.read.load(path, "binaryFile", **RECURSIVE_LOOKUP_OPTIONS)
    non_empty_df = binary_df.select(_get_relative_path(spark, path))
    return union_by_name(
        _select_file_bodies(text_df, path),
        _find_empty_files(text_df, non_empty_df, path),
    )


def stream_whole_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``file_name`` and ``body`` of non-empty files as they arrive in a directory."""
    return _select_file_bodies(
        file_stream(spark).text(source_dir, wholetext=True, **RECURSIVE_LOOKUP_OPTIONS),
        source_dir,
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read ``file_name``, ``line_no`` (1-based) and ``line``. An empty file yields one empty line.

    The line separator is CR, LF or CRLF, unless ``line_sep`` is given.

    Large files are read as parallel blocks. A line's number is its position in its block plus the
    line counts of the file's preceding blocks, so no file has to be collected into one task. The
    text is scanned only once, because a second scan might use different block boundaries.
    """
    if _is_parquet_path(path):
        return spark.read.schema(FILE_LINE_SCHEMA).parquet(path)
    text_df = spark.read.text(path, lineSep=line_sep, **RECURSIVE_LOOKUP_OPTIONS)
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    blocks_df = lines_df.groupBy("uri", "block").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("size").over(Window.partitionBy("uri").orderBy("block"))
    file_name = _get_relative_path(spark, path, "uri")
    offset = (cumulative_lines - col("last")).alias("shift")
    offsets_df = broadcast_if_small(blocks_df.select("uri", "block", file_name, offset))
    line_no = (col("place") + col("shift")).cast("int").alias("line_no")
    empty_files_df = _find_empty_files(text_df, offsets_df, path)
    return union_by_name(
        lines_df.join(offsets_df, ["uri", "block"]).select(
            "file_name", line_no, "line"
        ),
        empty_files_df.withColumns({"line_no": lit(1), "line": lit("")}),
    )
