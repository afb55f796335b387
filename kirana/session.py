"""Session settings and the shared work folder.

Jobs that must write (cleaned CSV files, new table versions, lineage cuts)
write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by every executor, so a lost executor never takes written
state with it. Only a local-mode session without one gets a temporary
folder; on a cluster the library never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting, Arrow for the few pandas hand-offs, and streaming state kept in
# RocksDB on local disk rather than in executor memory (the listing stream's
# deduplication state grows with the distinct rows seen).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # those no longer in use
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "kirana",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``master`` is left to the cluster when None. ``shuffle_partitions`` should
    be sized so that one shuffle partition holds roughly 100-200 MB at the
    target data size; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as the cluster set it.

    Only a session running in local mode, where every task shares one
    machine, gets a fresh temporary folder when none is set; on a cluster an
    unset folder is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="kirana-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder.

    Each call returns a new path, so a run never touches another run's files.
    """
    return f"{checkpoint_root(spark)}/kirana/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between iterations of looping jobs so that plans stay small and a
    lost executor does not force recomputation from the first iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in a fresh work folder and read it from there.

    For wide rows that are used several times: they take less than half the
    space of a checkpoint, and each use reads only the columns it needs.
    """
    path = work_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
