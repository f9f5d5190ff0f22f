"""Versioned output folders.

An output is a folder of numbered versions: `v00001`, `v00002` and so on. Each write creates a new version, and
readers use the latest committed one. A rerun therefore replaces the output atomically, a failed run leaves the
previous result readable, and nothing is ever deleted; expiring old versions is left to the storage retention policy.
"""

import re

from pyspark.sql import SparkSession

from larkspur.errors import TooManyValuesError

_SUCCESS_MARKER = "_SUCCESS"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def find_hidden_paths(
    spark: SparkSession, folder: str, limit: int
) -> tuple[list[str], list[str]]:
    """Recursively find the folders and files that Spark's readers skip because their names start with '.' or '_'."""
    file_system, _ = _get_filesystem_and_path(spark, folder)
    parent_glob, entries = without_wildcards(folder), []
    while file_system.globStatus(
        _get_filesystem_and_path(spark, f"{parent_glob}/*")[1]
    ):
        hidden = file_system.globStatus(
            _get_filesystem_and_path(spark, f"{parent_glob}/[._]*")[1]
        )
        if len(entries) + len(hidden) > limit:
            raise TooManyValuesError(
                f"over {limit} hidden names in {folder}, such as {hidden[0].getPath().toString()}"
            )
        entries += [
            (status.getPath().toString(), status.isDirectory()) for status in hidden
        ]
        parent_glob += "/*"
    return [path for path, is_folder in entries if is_folder], [
        path for path, is_folder in entries if not is_folder
    ]


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, within or between file systems."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's full URI, resolved against the session's default file system and working directory."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker from a committed write."""
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return file_system.exists(path)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create a `_SUCCESS` marker to commit a folder built by several writes, or to record a completed step."""
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    file_system.createNewFile(path)


def next_version(spark: SparkSession, output_path: str) -> str:
    """Return the version folder for the next write to `output_path`."""
    return _version_folder(
        output_path, max(_list_versions(spark, output_path), default=0) + 1
    )


def latest_version(spark: SparkSession, output_path: str) -> str | None:
    """Return the latest committed version folder under `output_path`, if any."""
    folders = (
        _version_folder(output_path, version)
        for version in sorted(_list_versions(spark, output_path), reverse=True)
    )
    return next((folder for folder in folders if is_committed(spark, folder)), None)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to its latest committed version. Other paths are returned unchanged."""
    if not _list_versions(spark, path):
        return path
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no write to {path} has finished")
    return latest


def _list_versions(spark: SparkSession, output_path: str) -> list[int]:
    file_system, pattern = _get_filesystem_and_path(spark, f"{output_path}/v[0-9]*")
    names = (
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )
    return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{5,}", name)]


def _version_folder(output_path: str, version: int) -> str:
    return f"{output_path}/v{version:05d}"


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
