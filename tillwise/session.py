"""Session helpers: recommended settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins from runtime
# sizes (broadcasting only sides it has measured), coalesces small shuffle
# partitions and splits skewed join partitions; timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for job state: the cluster's checkpoint
    folder when it names one, else the catalog's warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    on_one_machine = spark.sparkContext.master.startswith("local")
    if not on_one_machine and not spark.conf.get("spark.checkpoint.dir", None) and root.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable ``checkpoint()`` usable.  A folder the cluster already
    names is kept; only when none is set is one placed under the warehouse."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/_checkpoints")


def run_dir_for(spark: SparkSession, job: str, source: str) -> str:
    """The folder that holds a job's output and progress for one source; the
    same for every run, so that a restarted job resumes."""
    return f"{shared_root(spark)}/_runs/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
