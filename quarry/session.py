"""Session helpers: building a session, the shared checkpoint folder and scratch space.

Lineage is cut with reliable ``checkpoint()`` into the folder that the cluster names in
``spark.checkpoint.dir``. Only when no such folder is configured (local runs and tests) does
this module pick a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (one row per tag, never expiring) lives off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app: str = "quarry", master: str | None = None, shuffle_partitions: int | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library is designed for (AQE on, UI off, UTC)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``; only when neither is
    set, and Spark runs on this machine alone, does it create a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one job's outputs."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/quarry-{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return it with a short lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def large(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that sorts both sides.

    Spark goes by bytes, and numbers compress so well that it would take millions of rows for a small table and
    build it whole in the driver's memory, to send it to every executor.
    """
    return df.hint("merge")


_SHIPPED_ATTR = "_quarry_package_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context), for the pandas UDFs.

    An installed package needs nothing; otherwise the package folder is zipped and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="quarry-package-")
    archive = shutil.make_archive(os.path.join(staging, "quarry"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)
