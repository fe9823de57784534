"""Spark session settings and the shared working folder.

Every job that writes intermediate or output data does so under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared
storage (HDFS, object store), so a lost executor or a restarted job finds what
was written before. Only when the setting is absent, as in local tests, is a
fresh folder created and installed as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library should carry: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# join partitions, so a hot file or key does not pin one task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rinkflow",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task.
        settings["spark.driver.memory"] = "12g"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need not run where it is installed."""
    package = Path(__file__).parent
    archive = f"{package.name}.zip"
    if any(f.endswith(f"/{archive}") for f in spark.sparkContext.listFiles):
        return
    path = Path(tempfile.mkdtemp(prefix="rinkflow-package-")) / archive
    with zipfile.ZipFile(path, "w") as z:
        for module in package.rglob("*.py"):
            z.write(module, module.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(path))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session; when the session names none, a fresh local folder
    is created and registered, which only happens outside a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        configured = tempfile.mkdtemp(prefix="rinkflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rinkflow/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it from there.

    Used where several later steps read an expensive intermediate. Each step then reads only
    the columns it needs, the table's size in bytes decides whether a join broadcasts it,
    and a lost executor costs its own tasks only.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
