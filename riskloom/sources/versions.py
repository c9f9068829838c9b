"""Atomic publishing of versioned outputs.

An output is a directory of numbered versions: ``v000001``, ``v000002`` and so on. A run writes the next version and
then marks it as published, and readers use the latest published version. An interrupted run does not affect readers.
Nothing is deleted, so cleanup of old versions is left to the storage retention policy.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskloom.errors import MissingOutputError
from riskloom.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 6


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List an output's version directories, oldest first, including unpublished versions."""
    return [
        f"{path}/{name}"
        for name in files.find(spark, path, "v" + "[0-9]" * _VERSION_DIGITS)
    ]


def version_number(folder: str) -> int:
    """Parse the version number from a version directory path."""
    return int(folder[-_VERSION_DIGITS:])


def next_version_dir(spark: SparkSession, path: str) -> str:
    """Return the directory path for the next version of an output."""
    next_version = max(map(version_number, list_versions(spark, path)), default=0) + 1
    return f"{path}/v{next_version:0{_VERSION_DIGITS}d}"


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether the version in ``folder`` is marked as published."""
    return files.exists(spark, f"{folder}/{PUBLISHED_MARKER}")


def mark_published(spark: SparkSession, folder: str) -> None:
    """Write the marker file that makes the version in ``folder`` visible to readers."""
    files.write_text(spark, f"{folder}/{PUBLISHED_MARKER}", "")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory under ``path`` and publish it if the block exits without an exception."""
    version_dir = next_version_dir(spark, path)
    yield version_dir
    mark_published(spark, version_dir)


def current_version_dir(spark: SparkSession, path: str) -> str | None:
    """Return the directory of an output's latest published version, or ``None`` if there is none."""
    return next(
        (
            folder
            for folder in reversed(list_versions(spark, path))
            if is_published(spark, folder)
        ),
        None,
    )


def resolve_read_path(spark: SparkSession, path: str, what: str = "data") -> str:
    """Return the current version directory of ``path``, or ``path`` itself if it is unversioned."""
    if version_dir := current_version_dir(spark, path):
        return version_dir
    if list_versions(spark, path) or not files.exists(spark, path):
        raise MissingOutputError(f"No {what} is stored at {path}.")
    return path
