"""Session settings, storage locations and lineage cuts.

Where things are written:

* tables go under a *warehouse root*: the ``spark.emporia.warehouse`` setting
  when present, else ``<spark.sql.warehouse.dir>/emporia``.  On a cluster
  both name shared storage.
* each source folder gets its own workspace below that root, so warehouses
  built from different inputs never mix.
* checkpoints (streaming state, lineage cuts) go under ``spark.checkpoint.dir``
  as the cluster configures it.  Only when that setting is absent does the
  library pick a folder inside the warehouse root.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "spark.emporia.warehouse"


def build_session(app: str = "emporia", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs expect.

    AQE re-plans joins and coalesces partitions at run time, and splits skewed
    join partitions; the session time zone is fixed so that nothing depends on
    the machine's zone (the data is zone-less anyway).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        # Let Spark delete checkpoint files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/emporia"


def workspace(spark: SparkSession, source_dir: str) -> str:
    """Folder for everything built from ``source_dir``."""
    absolute = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute.rstrip("/"))) or "root"
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{tag}-{digest}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one of our own only when none is set.

    ``spark.checkpoint.dir`` is read from the session.  When it is absent,
    a folder below the warehouse root is used (stable across sessions, so a
    restarted stream finds its progress) and the context's checkpoint folder
    for ``DataFrame.checkpoint`` is pointed there as well.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local") and not spark.conf.get(WAREHOUSE_SETTING, None):
        raise ValueError(f"set spark.checkpoint.dir or {WAREHOUSE_SETTING} to a folder that all executors share")
    root = configured.rstrip("/") if configured else warehouse_root(spark) + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def stream_checkpoint(spark: SparkSession, target: str, name: str) -> str:
    """Checkpoint location of the streaming job ``name`` writing to ``target``.

    The location is derived from the target path, so a job writing to a new
    table starts fresh and a restarted job finds its own progress.
    """
    digest = hashlib.sha1(target.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/emporia-streams/{name}-{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder and cut its lineage.

    Used by iterative jobs so that plans do not grow with every round, and so
    that a lost executor never forces a replay of earlier rounds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
