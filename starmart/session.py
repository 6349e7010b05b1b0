"""Session settings and the shared folder for materialised intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every starmart job relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time, and results never depend on the zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Rows that one task of a large sort, grouping or join should hold.
ROWS_PER_TASK = 250_000


def task_count(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks for ``rows`` rows: one per core at least, and more when each would hold over ``rows_per_task``."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def build_session(master: str | None = None, app_name: str = "starmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of every file at or under ``path``, on any file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listing = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    files = []
    while listing.hasNext():
        file = listing.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return files


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and materialised tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster must live on shared storage so that every executor sees it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "starmart needs a shared folder: set spark.checkpoint.dir "
                "(or call sparkContext.setCheckpointDir) before running jobs"
            )
        spark.sparkContext.setCheckpointDir(configured)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like ``checkpoint`` but computes ``df`` only once,
    and later queries get column pruning and filter pushdown on the stored
    copy.  Each call writes a new folder; nothing earlier is touched.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Intermediates:
    """Tables that one job stores on the way to its result, removed once nothing reads them.

    Only folders that ``store`` itself has made are ever removed.
    """

    def __init__(self) -> None:
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """``materialize``, remembering the folder."""
        path = new_work_dir(df.sparkSession, purpose)
        df.write.parquet(path)
        stored = df.sparkSession.read.parquet(path)
        self._folders[id(stored)] = (stored, path)
        return stored

    def remove(self, *tables: DataFrame) -> None:
        """Remove stored tables; whatever was computed from them must be stored by now."""
        for table in tables:
            _, path = self._folders.pop(id(table))
            jvm = table.sparkSession.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
