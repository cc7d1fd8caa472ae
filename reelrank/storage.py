"""Where jobs keep checkpoints, intermediate tables and outputs.

Jobs that cut lineage or write tables need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(a shared file system or object store); it is read from the session and
never replaced.  Only when a local-mode session has no checkpoint folder
(tests, a laptop) does this module create one in the local temporary
directory, because in local mode the driver is the only executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Setting that names a shared folder for tables that outlive the application.
WORK_DIR = "spark.reelrank.workDir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "reelrank writes checkpoints and intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="reelrank-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/reelrank-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def is_lasting(spark: SparkSession) -> bool:
    """Whether the session names a folder whose tables later applications take up."""
    return bool(spark.conf.get(WORK_DIR, None))


def work_folder(spark: SparkSession, label: str, *made_from) -> str:
    """The folder of a job's tables.

    With ``spark.reelrank.workDir`` set, it depends only on ``label`` and
    ``made_from`` (input, its state, settings), so a run that was stopped goes
    on where it ended, also in a new application.  Otherwise it is new.
    """
    if not is_lasting(spark):
        return new_run_folder(spark, label)
    digest = hashlib.sha256(repr(made_from).encode()).hexdigest()[:16]
    return join_path(spark.conf.get(WORK_DIR), f"{label}-{digest}")


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', which works for local and remote URIs."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it, local or remote."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder written by Spark is complete (has _SUCCESS)."""
    marker, file_system = _file_system(spark, join_path(path, "_SUCCESS"))
    return bool(file_system.exists(marker))


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and latest change of a table, to notice when its files change."""
    table, file_system = _file_system(spark, path)
    if not file_system.exists(table):
        return 0, 0, 0
    size = file_system.getContentSummary(table)
    changed = max((status.getModificationTime() for status in file_system.listStatus(table)), default=0)
    return size.getLength(), size.getFileCount(), changed


def materialise(df, label: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (an eager reliable checkpoint runs it twice unless it is cached) and
    stores it columnar and compressed.  The folder is new for every call.
    """
    path = join_path(new_run_folder(df.sparkSession, label), "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialise_keyed(df, label: str):
    """Like ``materialise``, with a number in ``row_key`` that no other row has.

    The numbers are stored with the rows, so every later read sees the same
    ones, also where ids repeat or are null.
    """
    return materialise(df.select(F.monotonically_increasing_id().alias("row_key"), "*"), label)
