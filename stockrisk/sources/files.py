"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path segments onto the ``directory`` URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = _get_filesystem_and_path(spark, uri)
    return fs.exists(path)


def ensure_directory(spark: SparkSession, uri: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, path = _get_filesystem_and_path(spark, uri)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the entry names in a directory in arbitrary order, or nothing if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if fs.exists(path):
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def read_json(spark: SparkSession, uri: str) -> Any:
    fs, path = _get_filesystem_and_path(spark, uri)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomically(spark: SparkSession, uri: str, document: Any) -> None:
    """Write a JSON file atomically by renaming a temporary file; the target must not already exist."""
    fs, path = _get_filesystem_and_path(spark, uri)
    _, temp_path = _get_filesystem_and_path(
        spark, join(path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{uri} was written by another job")


def _get_filesystem_and_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
