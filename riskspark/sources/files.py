"""File listing and small text file I/O, using the Hadoop FileSystem API to support any cluster file system."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, for readers that accept glob patterns."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a text file, as Spark would read it. Return ``None`` if the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    length = fs.getFileStatus(hadoop_path).getLen()
    split = getattr(spark._jvm, "org.apache.hadoop.mapreduce.lib.input.FileSplit")(
        hadoop_path, 0, length, None
    )
    split = getattr(spark._jvm, "org.apache.hadoop.mapred.FileSplit")(split)
    reader = getattr(spark._jvm, "org.apache.hadoop.mapred.LineRecordReader")(
        fs.getConf(), split
    )
    try:
        line = reader.createValue()
        return line.toString() if reader.next(reader.createKey(), line) else None
    finally:
        reader.close()


def child_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names in a directory that match a glob, or an empty list if the directory is missing."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(path)}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or the first data file found under it, has a ``.parquet`` extension."""
    fs, root = _get_fs_and_path(spark, path)
    if root.getName().endswith(".parquet"):
        return True
    pending_dirs = [root]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isFile():
                return name.endswith(".parquet")
            pending_dirs.append(status.getPath())
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
