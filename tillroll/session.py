"""Session settings and the shared checkpoint folder.

``build_session`` is a convenience for local runs and tests.  On a cluster the
session comes from the platform; the library only reads its settings.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# splits skewed shuffle partitions (one product sits on about a tenth of all
# lines), and dimension tables are broadcast only when their measured size is
# under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state outgrows memory: deduplication keeps every line it has seen.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillroll",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up only on a local master.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is used
    as is.  When nothing is set and the master is local, every task runs on this
    machine, so a fresh temporary folder is a valid shared folder; on a cluster
    the caller must configure one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    suffix = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{suffix}"


def ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Grouped pandas functions reference helpers in this package.  Pickling them
    by value means executors need numpy and pandas but not an installed copy of
    the package.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if not getattr(package, "_shipped_by_value", False):
        cloudpickle.register_pickle_by_value(package)
        package._shipped_by_value = True


def spread_groups(df, keys):
    """``df`` dealt by ``keys`` over the configured partitions, for Python work on small rows or groups.

    Adaptive execution would merge small partitions into one task and run their
    Python work one after another.  A partitioning with an explicit count is never
    merged, but Spark drops it where the rows are dealt by the same keys already.
    Dealing them by a hash of the keys, ``_group_hash``, keeps it.
    """
    from pyspark.sql import functions as F

    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_group_hash", F.xxhash64(*keys)).repartition(max(count, 1), "_group_hash")


def apply_per_group(df, keys, function, schema):
    """``df.groupBy(*keys).applyInPandas(function, schema)``, with the groups spread over the configured partitions.

    As the hash that deals them is grouped by as well, no second shuffle follows.
    """
    return spread_groups(df, keys).groupBy("_group_hash", *keys).applyInPandas(function, schema)


def stored(df, name):
    """Write ``df`` under the shared checkpoint folder and read it back.

    What follows never repeats the work, also after an executor is lost.  Unlike
    a checkpoint, the files are compressed and carry a size, by which Spark
    decides whether a join may broadcast them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
