"""Table versioning: each write creates a new numbered version alongside the previous ones.

Readers use the latest committed version, so replacement is atomic, a failed job leaves the
previous version current, and jobs never delete data at a caller-supplied path.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tickerloom.sources import files

_VERSION_NAME = re.compile(r"v(\d{8})(-\w+)?")


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List all version paths under `path`, including uncommitted ones, newest first."""
    return [
        f"{path}/{match.string}"
        for match in reversed(_list_version_matches(spark, path))
    ]


def get_next_version_path(spark: SparkSession, path: str, suffix: str = "") -> str:
    """Return an unused path for the next version. Assumes no concurrent writers."""
    latest_version = max(
        (int(match[1]) for match in _list_version_matches(spark, path)), default=0
    )
    return f"{path}/v{latest_version + 1:08d}{suffix}"


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's path, or raise `FileNotFoundError` if none exists."""
    for version_path in list_versions(spark, path):
        if files.is_committed(spark, version_path):
            return version_path
    raise FileNotFoundError(f"{path} is missing or was not written completely")


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path for a versioned table, otherwise `path` itself.

    Raises `FileNotFoundError` if the path is missing or none of its versions is committed.
    """
    version_glob = f"{path}/v{'[0-9]' * 8}"
    is_unversioned = files.glob_exists(spark, path) and not files.glob_exists(
        spark, version_glob
    )
    return path if is_unversioned else get_current_version_path(spark, path)


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List full snapshots older than the current version, for a retention policy to remove.

    The incremental parts of a `KeyedTable` depend on each other and are excluded; use the
    table's own API for those.
    """
    current_path = get_current_version_path(spark, path)
    snapshots = [
        f"{path}/{match.string}"
        for match in _list_version_matches(spark, path)
        if not match[2]
    ]
    return [version_path for version_path in snapshots if version_path < current_path]


def _list_version_matches(spark: SparkSession, path: str) -> list[re.Match]:
    return list(
        filter(None, map(_VERSION_NAME.fullmatch, files.list_child_names(spark, path)))
    )
