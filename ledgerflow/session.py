"""Session settings and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is planned for: adaptive execution
# re-plans joins from runtime sizes and splits skewed shuffle partitions.
# Broadcasts are decided only from the measured size of a finished shuffle
# stage (the static, file-size estimate is switched off, since compressed
# files say little about the size of an aggregated side).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  catalog_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    ``catalog_dir`` keeps tables in a persistent Hive catalog (warehouse and
    metastore under that folder), so a later run resolves them by name. A
    cluster normally points ``hive.metastore.uris`` at its shared metastore instead.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if catalog_dir:
        builder = (builder.config("spark.sql.warehouse.dir", f"{catalog_dir}/warehouse")
                   .config("javax.jdo.option.ConnectionURL",
                           f"jdbc:derby:;databaseName={catalog_dir}/metastore;create=true")
                   .enableHiveSupport())
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without that setting: it gets a private folder.
    On a cluster the executors would not see each other's files there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = context._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
    if not current.isDefined():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of one job; its writer creates it."""
    return f"{checkpoint_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into a table in the shared folder, and read from there afterwards.

    Unlike ``checkpoint()``, which computes its input a second time, and keeps the columns prunable.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_database(spark: SparkSession, prefix: str = "ledger") -> str:
    """Create a fresh catalog database whose tables live under the checkpoint root."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, f"db-{name}")
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION '" + location.replace("'", "") + "'",
              args={"db": name})
    return name
