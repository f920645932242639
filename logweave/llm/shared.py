"""Tables and files that all executors can read, under the shared checkpoint folder.

``saved`` cuts a plan by writing it as Parquet, so later steps survive lost
executors and do not compute it again.  Files with a format of their own are
written by the tasks through Arrow's file systems (local or mounted folders,
HDFS, S3 and others).  Every attempt of a task takes a new file name and hands
it on as a row: only files named in the saved rows count, so a task that is run
again or twice leaves no trace in the result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame

from logweave.session import scratch_folder


def saved(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written as Parquet to a new shared folder and read again."""
    spark = frame.sparkSession
    path = scratch_folder(spark, label)
    frame.write.mode("overwrite").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow file system and path of ``uri``, which Hadoop may write with one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, name: str) -> str:
    """A file name in ``folder`` that no other attempt of the task takes."""
    stem, dot, suffix = name.partition(".")
    return f"{folder}/{stem}-{uuid.uuid4().hex}{dot}{suffix}"


def open_output(uri: str):
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    system, path = locate(uri)
    return system.open_input_file(path)


_kept: dict[tuple, Any] = {}


def kept_by_worker(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, kept by a Python worker until it asks for another object.

    Workers serve one operator after another, so only one large table of words
    at a time may stay in their memory.
    """
    key = (make, *args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]
