"""Small files that the driver keeps beside a job's output, on any file system that Spark can open."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    files, found = _open(spark, path)
    return files.exists(found)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Names in a folder that match a glob ``pattern``, in order; none if it does not exist."""
    files, found = _open(spark, folder)
    if not files.exists(found):
        return []
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(s.getPath().getName() for s in files.listStatus(found, wanted))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an older one."""
    files, found = _open(spark, path)
    out = files.create(found, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    files, found = _open(spark, path)
    data = files.open(found)
    try:
        return bytes(data.readAllBytes()).decode()
    finally:
        data.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they made in the same run."""
    files, found = _open(spark, path)
    files.delete(found, True)
