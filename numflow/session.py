"""Session-level helpers: where jobs keep checkpoints and written tables, and how tables are loaded."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None) or None
    except Exception:
        return None


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for checkpoints and job output.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that setting gets a
    fresh private folder, which is then also installed as the session's checkpoint folder.
    """
    root = _conf(spark, "spark.checkpoint.dir") or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="numflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty location under the shared root, unique to one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def list_by_core(spark: SparkSession) -> SparkSession:
    """The session, with no more tasks for a listing of folders than the cluster has cores.

    By default Spark lists each folder in a task of its own, and every task reports to the driver. A layer has a
    folder for each ingest batch, so the reports would outgrow the list. A setting of the session's own is kept.
    """
    if _conf(spark, LISTING_TASKS) is None:
        spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    return spark


def batch_by_size(spark: SparkSession) -> SparkSession:
    """The session, with at most about 1 MB of rows in a batch that goes to a Python worker.

    By default a batch is 10,000 rows. With whole texts in them that is tens of megabytes, which both the executor
    and the worker hold several times over, and more the longer the texts are. A setting of the session's own is kept.
    """
    if _conf(spark, BATCH_BYTES) is None:
        spark.conf.set(BATCH_BYTES, str(1 << 20))
    return spark


def table_path(tables_dir: str, name: str) -> str:
    """Location of ``<name>.parquet`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path pattern under which a stream finds ``<name>.parquet``, be it one file or a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once under the shared root and return it as read back.

    Later steps then know its true size, and a lost executor costs no more than a file to read again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
