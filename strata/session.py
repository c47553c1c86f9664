"""Session set-up and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for all epoch conversions, adaptive execution
# for skewed joins and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "strata",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    On a cluster the master and the checkpoint folder come from the cluster's own settings;
    only when no checkpoint folder is configured (local runs, tests) a private one is made.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. A local session without one gets a private folder; on
    a cluster such a folder would be out of the executors' reach, so there the setting is required."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="strata-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that no other job uses; whoever writes to it through
    Spark creates it, in whatever file system the checkpoint folder lies."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_dir`` named in this run, once nothing reads it any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def use_utc(spark: SparkSession) -> None:
    """All days, hours and epoch conversions of the jobs are UTC, whatever the host's zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` (in a UTC session)."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage (a reliable
    checkpoint: it survives the loss of the executors that computed it)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and read it back:
    later branches of a plan that reuse it scan these narrow files instead of recomputing the
    lineage from the raw input, and the copy survives the loss of executors. Files are read thousands of
    rows at a time; for very large rows, ``rows_per_file`` keeps that within memory (0: no limit)."""
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)
