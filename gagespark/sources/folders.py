"""Folders on the cluster's file system."""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SUPERSEDED_DIR = "_superseded"

# Matches data files, marker files, checksums and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|\w+=")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="gagespark-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path inside the shared directory."""
    return f"{get_shared_folder(spark)}/gagespark/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def replacing(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for `folder`, raising `FileExistsError` if it contains non-Spark files."""
    _check_only_spark_files(df.sparkSession, folder)
    return df.write.mode("overwrite").option("path", folder)


def archive_superseded_tables(
    spark: SparkSession, output_dir: str, tables: Sequence[str]
) -> None:
    """Move a previous run's `tables` in `output_dir` to `_superseded`, so they are not mistaken for current output.

    Nothing is deleted. Each call archives to its own timestamped subdirectory.
    """
    existing_tables = [
        table for table in tables if list_entry_names(spark, f"{output_dir}/{table}")
    ]
    for table in existing_tables:
        _check_only_spark_files(spark, f"{output_dir}/{table}")
    archive_dir = f"{output_dir}/{new_superseded_path()}"
    for table in existing_tables:
        make_folder(spark, posixpath.dirname(f"{archive_dir}/{table}"))
        move_path(spark, f"{output_dir}/{table}", f"{archive_dir}/{table}")


def new_superseded_path() -> str:
    """Return a timestamped path, relative to the output directory, for archiving a previous run's output."""
    return f"{SUPERSEDED_DIR}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants, comparing fully qualified paths."""
    fs_and_paths = _get_fs_and_path(spark, path), _get_fs_and_path(spark, folder)
    qualified_path, qualified_folder = (
        f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in fs_and_paths
    )
    return qualified_path.startswith(qualified_folder)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move the file or directory `source` to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on directories that the caller wrote during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _check_only_spark_files(spark: SparkSession, folder: str) -> None:
    unexpected_entries = [
        name
        for name in list_entry_names(spark, folder)
        if not _TABLE_ENTRY_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{folder} is not a table that Spark wrote: it holds {unexpected_entries[0]}"
        )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
