"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto `base_dir`."""
    return "/".join([base_dir.rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total bytes in all files and directories matching a glob, or 0 if none match."""
    fs, path = _resolve(spark, pattern)
    statuses = fs.globStatus(path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute path, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def relative_path(spark: SparkSession, uri: Column, base_dir: str) -> Column:
    """Convert a file URI reported by a scan to a path relative to `base_dir`."""
    fs, path = _resolve(spark, base_dir)
    root = fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"
    uri_path = regexp_replace(uri, "^[^/]*:(//[^/]*)?", "")
    encoded_path = substr(uri_path, lit(len(root) + 1))
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def to_literal_glob(location: str) -> str:
    """Return a glob matching only `location`, as file streams accept globs but not single files."""
    return re.sub(r"([^/]+)/*$", r"{\1}", location)


def stream_options(files_per_batch: int | None) -> dict:
    """Build file stream options. By default, Spark ignores files a week older than the newest."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {**rate_limit, "maxFileAge": "36500d"}


def with_isolated_staging(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to use its own staging directory.

    Otherwise all writes to a directory share `_temporary/0`, and an append also commits any
    output left there by a killed job.
    """
    return writer.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def write_list(spark: SparkSession, location: str, items: list[str]) -> None:
    """Write a short list as JSON. A partial write reads back as an empty list."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(json.dumps(items).encode())


def read_list(spark: SparkSession, location: str) -> list[str]:
    """Read a list written by `write_list`, or return `[]` if the file is missing or malformed."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return []
    with closing(fs.open(path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except ValueError:
        return []
