"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides that turn out small) and splits skewed
# shuffle partitions; UTC keeps calendar arithmetic stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder of its own, so a cluster
    job never falls back to a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job for one input location, under the shared folder.

    The input location is folded into the name so that runs over different
    inputs never share state or outputs.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/cohortlens/{job}/{tag}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table under the shared folder and read back.

    Like a checkpoint it cuts the lineage, so that a lost executor costs no
    recomputation; unlike one it lets the planner see the table's real size, on
    which broadcast joins depend.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cohortlens/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
