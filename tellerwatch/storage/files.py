"""Access any Hadoop-compatible file system (local, HDFS, object stores) through the Spark session."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file. Fails if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match `pattern`, or an empty list if `folder` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]
