"""Session helpers: shared working folders and recommended settings.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only on a local master, where that setting is commonly unset, is a
fresh temporary folder created and registered in its place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Session key remembering the folder made for a local session without one.
LOCAL_KEY = "feedlens.local.shared.dir"

def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``.  When neither is set and the master is
    local, a new temporary folder is created and registered; on a cluster an
    unset value is an error, since a machine-local folder would not be seen
    by the executors.
    """
    root = (spark.conf.get(CHECKPOINT_KEY, None) or spark.conf.get(LOCAL_KEY, None)
            or spark.sparkContext.getCheckpointDir())
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="feedlens-")
    spark.conf.set(LOCAL_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, one per call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table's folder exists and was written to the end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used where a result feeds several branches of a plan: it is computed
    once (a reliable ``checkpoint()`` would compute it twice), and a lost
    executor later recomputes only from the written files.  The table is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
