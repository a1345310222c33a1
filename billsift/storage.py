"""Directory operations for any Hadoop-compatible file system."""

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_FOLDER = "spark.checkpoint.dir"


def join(*parts: str) -> str:
    """Join the parts of a path or URI."""
    return posixpath.join(*parts)


def unique_name(label: str) -> str:
    """Return a file name prefixed with ``label`` that is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return join(_shared_folder(spark), "billsift", unique_name(label))


class ScratchFolder:
    """A temporary directory for intermediate results, deleted on application exit at the latest.

    These are the only directories the library deletes. Each instance generates its own path, so it
    cannot delete pre-existing data.
    """

    def __init__(self, spark: SparkSession):
        self._path = new_work_path(spark, "scratch")
        make_folder(spark, self._path)
        self._system, self._location = _resolve(spark, self._path)
        self._system.deleteOnExit(self._location)

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        return join(self._path, unique_name("rows"))

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billsift-"))
    return sc.getCheckpointDir()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use outside Spark."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
