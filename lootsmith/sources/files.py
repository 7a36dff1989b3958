"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in ``directory``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, contents: Any) -> None:
    """Create a small JSON file, which must not exist yet."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(contents).encode())


def write_json_if_absent(spark: SparkSession, path: str, contents: Any) -> bool:
    """Atomically create a JSON file and its directory. Only one concurrent writer gets True."""
    parent, dir_name, file_name = path.rsplit("/", 2)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    write_json(spark, f"{parent}/{staging_dir}/{file_name}", contents)
    fs, target = _resolve_path(spark, f"{parent}/{dir_name}")
    renamed = fs.rename(_resolve_path(spark, f"{parent}/{staging_dir}")[1], target)
    # A rename never replaces a non-empty directory. If another writer won the race, the staging
    # directory is moved inside the target instead.
    return renamed and not exists(spark, f"{parent}/{dir_name}/{staging_dir}")
