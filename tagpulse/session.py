"""Session helpers: a tuned SparkSession for the command line, and the shared folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Where none is named they use a folder under the
session's warehouse, which every executor has to reach anyway.
"""

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tagpulse", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off, for batch runs."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data; also makes it the checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir")
                            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
