"""Session settings and lineage cuts shared by the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app: str = "skyshelf", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off and AQE on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; the jobs never invent a
    machine-local folder there. Only a local-mode session without the setting
    gets a fresh scratch folder of its own.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="skyshelf-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's output."""
    import uuid

    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame, name: str = "stage", free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared checkpoint folder and read it back.

    One job computes the rows once; later plans (and retries after a lost
    executor) start from the written files instead of replaying the lineage.
    ``free_shuffles`` deletes the job's shuffle files as soon as the table is
    written, not when the session next cleans up; for jobs that shuffle much.
    """
    path, conf = scratch_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, name: str) -> tuple[DataFrame, str, int]:
    """Write all rows of a report to a new folder; return them with their path and number."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    return rows, path, rows.count()


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")
