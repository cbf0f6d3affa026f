"""Session construction and the shared working folder for tables, stages and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for running the jobs; a cluster deployment passes its own sizes on top of these.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Whole messages (up to about 100 KB) travel to Python functions in Arrow batches; a thousand per
    # batch keeps a batch near 10-100 MB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    # Parquet columns hold whole messages (up to about 100 KB); 512 rows per vectorized batch keeps a
    # reader batch near 50 MB instead of 400 MB at the default 4,096.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming state (the incremental pivot's seen documents) kept in RocksDB rather than the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tradeflow", conf: dict | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``.

    In local mode the driver is the only JVM, so it gets 8 GB unless ``conf`` says otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and "spark.driver.memory" not in (conf or {}):
            builder = builder.config("spark.driver.memory", "8g")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder under the system's
    temporary directory is created and registered as the checkpoint directory. On a cluster the
    setting is required, because a machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tradeflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_root` for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
