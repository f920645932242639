"""Session settings and scratch folders.

Library functions take the caller's session and never fix a master, broker
or path.  ``recommended_conf`` lists the settings the jobs are tuned for, and
``scratch_folder`` hands out fresh folders under the cluster's shared
checkpoint folder for sinks, checkpoints and round trips.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins at run time
# (broadcasting a side only once its real size is known to be small),
# coalesces small shuffle partitions and splits skewed ones; RocksDB keeps
# streaming state off the JVM heap so keyed state can grow with the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf() -> dict[str, str]:
    """Return a copy of the settings the jobs are tuned for."""
    return dict(RECOMMENDED_CONF)


def build_session(app_name: str = "logweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """SQL settings for queries that start in this block; the caller's own return after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting a private temporary folder is
    used, as a single machine has no shared storage to name.  On a cluster
    the setting is required, since executors on other machines must see it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logweave-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under the shared root, unique per call; what writes there makes the folder."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
