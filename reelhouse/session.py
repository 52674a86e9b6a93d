"""Session helpers: the shared work folder and a session builder for command-line use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is made and set as
    the checkpoint directory; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelhouse jobs")
    root = tempfile.mkdtemp(prefix="reelhouse-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables and exports."""
    return f"{checkpoint_root(spark)}/reelhouse/{name}-{uuid.uuid4().hex[:12]}"


def materialise(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Writes ``frame`` once to a new folder under the checkpoint root and reads it back.

    For inputs that several later jobs read: they scan the written table
    instead of recomputing its plan, and the lineage is cut there.
    """
    path = work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (True when that cannot be asked)."""
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return True
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the entries directly under ``path`` (no recursion), None when that cannot be asked."""
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def discard_work_dir(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`work_dir` made earlier in the same job, on any Hadoop file system.

    Only for scratch copies whose last reader has finished; callers never pass
    paths that came from arguments or settings.  Where the JVM gateway is not
    available (Spark Connect) the folder is left for the checkpoint folder's
    own clean-up.
    """
    if f"/reelhouse/" not in path:
        raise ValueError(f"not a reelhouse work folder: {path}")
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def build_session(app_name: str = "reelhouse", master: str | None = None) -> SparkSession:
    """A session with AQE on and the UI off, for the command-line entry points.

    ``spark.sql.shuffle.partitions`` is left to the deployment: size it so a
    shuffle partition holds roughly 128-256 MB at the target data volume.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
