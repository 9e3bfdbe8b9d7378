"""Hadoop FileSystem helpers for the cluster's shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import SparkSession

from windrow.session import is_local


@cache
def _java_class(jvm, name: str):
    """Look up a Java class. Cached because each component of the name costs a JVM round trip."""
    return getattr(jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_or_create_text(
    spark: SparkSession, path: str, decide: Callable[[], str]
) -> str:
    """Read the text file at ``path``, first creating it from ``decide()`` if it does not exist."""
    if not exists(spark, path):
        write_text(spark, path, decide())
    return read_text(spark, path)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set the modification time, which the streaming file source uses to order files."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return _fetch_paths(spark, fs.globStatus(hadoop_path))


def _fetch_paths(spark: SparkSession, entries) -> list[str]:
    """Return the sorted paths of a FileStatus array, fetched in bulk to avoid JVM round trips for each entry."""
    if not entries:
        return []
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    return sorted(
        _java_class(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [
        entry.rpartition("/")[2]
        for entry in _fetch_paths(spark, fs.listStatus(hadoop_path))
    ]


def list_partition_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer partition values of the ``column=N`` subfolders in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_children(spark, path)
        if name.startswith(prefix)
    )


def get_content_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def get_shared_root(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that all executors can reach.

    Only a local session may leave it unset, and then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="windrow-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def prepare_output_folder(
    spark: SparkSession, label: str, chosen: str | None = None
) -> str:
    """Return a run's output path: either ``chosen``, which must be empty, or a unique path under the shared root."""
    if chosen is None:
        return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    if list_children(spark, chosen):
        raise FileExistsError(f"{chosen} is not empty")
    return chosen


class ScratchFolder:
    """A uniquely named folder that this instance creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}{uuid.uuid4()}"
        self._files, self._location = _resolve_path(spark, self.path)
        self._files.mkdirs(self._location)

    def publish_as(self, path: str) -> None:
        """Rename the folder to its final path, so that its files become visible atomically."""
        move(self._spark, self.path, path)
        self.path = path
        self._files, self._location = _resolve_path(self._spark, path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a temporary folder under the shared root, and delete it on exit."""
    scratch = ScratchFolder(spark, f"{get_shared_root(spark)}/{label}-")
    try:
        yield scratch.path
    finally:
        scratch.remove()
