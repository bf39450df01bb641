"""Files that tasks read and write themselves, in storage that all executors share."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from premia.session import checkpoint_root


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder name of this run in the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def store(table: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Like ``checkpoint()``, this cuts the lineage, so that a lost executor costs no earlier step. The
    plan starts afresh too, which keeps planning short in loops.
    """
    path = run_folder(table.sparkSession, kind)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or a local path."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def new_file(uri: str, suffix: str) -> tuple[fs.FileSystem, str]:
    """A file name that no other attempt of a task uses; the folder exists afterwards."""
    system, path = shared_folder(uri)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{uuid.uuid4().hex}{suffix}"


def ship_file(spark: SparkSession, path: str) -> str:
    """Give every executor its own copy of a small file of the driver; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
