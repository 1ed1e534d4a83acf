"""Session-level helpers: where the library may write, and lineage cutting.

The library never changes query semantics through session settings; it only
reads ``spark.checkpoint.dir`` (the shared folder the cluster names for
checkpoints and intermediate tables).  When that setting is missing and Spark
runs in local mode, a private scratch folder is taken, as a test session would.
On a cluster the setting is required, because a machine-local folder would not
be visible to every executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "starmart.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (made up in local mode when unset)."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise ValueError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(path)
    return str(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None if nothing is there, on whatever file system Spark reaches the path by.

    Errors of the storage itself are raised, never taken for a missing path.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return None
    return "folder" if files.getFileStatus(hadoop_path).isDirectory() else "file"


def output_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder where a named job writes its tables for the given source folder.

    ``starmart.output.dir`` wins when set; otherwise a folder under the shared
    checkpoint folder, keyed by the source folder so that two sources never mix.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or os.path.join(shared_dir(spark), "starmart")
    place = source_dir if "://" in source_dir or source_dir.startswith("file:") else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(base, f"{os.path.basename(os.path.normpath(source_dir))}-{tag}", job)
