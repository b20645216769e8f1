"""Session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI decimals, UTC timestamps,
# adaptive execution (runtime join choice, partition coalescing, skew split)
# and streaming state kept in RocksDB on local disk rather than on the heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "workledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` as configured for the session. Only a
    local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would be lost with its executor, so the
    setting is required there.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for writing jobs")
    path = tempfile.mkdtemp(prefix="workledger-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/workledger/{job}-{uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` materialised with a reliable checkpoint in the shared folder.

    The folder is resolved first (see :func:`shared_dir`), so a local
    session without one still works; the checkpoint cuts the lineage and
    survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df):
    """``df`` written to the shared folder and read back.

    Spark then knows how large it is when it plans a join, and broadcasts it
    if it is small instead of shuffling the other side. Sorted rows take less room.
    """
    path = new_output_dir(df.sparkSession, "sized")
    df.sortWithinPartitions(*df.columns).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
