"""Plain-text log sources: raw line files and landing folders of log files.

Spark's text source reads plain and gzip files in one pass, choosing the codec
from the file name; gzip files cannot be split, so each one is one task, while
plain files split into blocks.  Lines end at LF only, so a lone carriage
return inside a line stays, and the CR of a CRLF pair is stripped afterwards.
Invalid UTF-8 is repaired in the JVM with ``make_valid_utf8``, which replaces
each maximal invalid subpart with U+FFFD.

Spark's source has three habits to know about.  Files whose names start with
``_`` or ``.`` are skipped, which lets a collector hide a file until it is
complete.  A byte-order mark at the start of a file is not part of its first
line.  A last line without a final newline loses a trailing CR like the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def clean_line(value: Column) -> Column:
    """A line as text: valid UTF-8, without the CR of a CRLF ending."""
    return F.regexp_replace(F.make_valid_utf8(value), "\r\\z", "")


def read_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw log as one ``value`` row per line of the given files, globs or folders, subfolders included."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(_paths(paths)).select(clean_line(F.col("value")).alias("value"))


def root_path(spark: SparkSession, path: str) -> str:
    """The escaped path component of ``path``'s fully qualified URI, without a trailing slash."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


def relative_path(file_uri: Column, root: str) -> Column:
    """The file's path below the folder ``root`` (from :func:`root_path`), unescaped.

    Spark reports files as escaped URIs whose scheme and authority may be
    spelled ``file:/`` or ``file:///``; both are removed before comparing.
    """
    path = F.regexp_replace(file_uri, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    rel = F.substring(path, len(root) + 2, 1 << 30)
    return F.try_url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` as ``path, value``.

    ``path`` is the file's path relative to ``root``.  Empty files give no
    rows, a blank line gives ``''`` and the last line counts without a final
    newline.  Subfolders are searched, so a landing tree of any depth works.
    """
    root_dir = root_path(spark, root)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return lines.select(
        relative_path(F.col("_metadata.file_path"), root_dir).alias("path"),
        clean_line(F.col("value")).alias("value"),
    )


def read_back_lines(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored lines of an export, in text order, to confirm it was written."""
    return spark.read.text(path).orderBy("value").limit(n)
