"""Session settings and the shared work folder used for job outputs and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime broadcast
# decisions, partition coalescing and skew-join splitting for hot keys).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streams remember every event id they have seen: on disk, not in an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def require_case_sensitive_names(spark: SparkSession) -> None:
    """Resolve column names case-sensitively. Change events carry both an envelope
    ``id`` and a payload ``Id``; without this Spark cannot tell them apart."""
    spark.conf.set("spark.sql.caseSensitive", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs write their outputs, stream checkpoints and lineage cuts below it, so that
    a lost executor never takes a result with it. The folder must be set by the
    cluster (or by the test that builds the session); there is no local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def default_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` for checkpoints and job outputs only where the session names
    no checkpoint folder (a local run or a test); a cluster's setting is kept.
    Returns the folder in use."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(folder)
    return shared_root(spark)


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, never-before-used output folder for one run of ``job_name``."""
    return f"{shared_root(spark)}/tidemark/{job_name}/run-{uuid.uuid4().hex}"
