"""Writing reporting tables: full replacement by versioned runs, clustered and
month-partitioned layouts.

Every run writes its tables into new folders ``<root>/<table>/run=<run_id>`` and, once
all of them are written, publishes them with one manifest file of its own in
``<root>/_commits``. Manifests are named by commit time and appear in one step, so runs
that publish at the same time don't disturb each other, and readers take the version
that was committed last. A table is replaced in full (months that lost all rows
disappear with the old version), a run that fails half-way leaves the previous tables
current, and nothing is ever deleted; old versions stay until the operator's retention
removes them.

A table can also be kept in parts (one folder per value of a part column, such as a
month): a run then rewrites only the parts it touches and commits one row per part,
and readers take the latest committed version of every part.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def default_root(spark: SparkSession) -> str:
    """Table root: ``premia.tables.root`` if set, else ``<warehouse>/premia``.

    On a cluster it must be storage that all machines share. That may be a mounted folder, whose path
    looks like that of a local one.
    """
    return spark.conf.get("premia.tables.root", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/premia"


def clustered(df: DataFrame, by: Sequence[str], split_by: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """Keep rows with equal ``by`` values together, in order, across output files.

    Range partitioning gives each task one contiguous key range and the sort orders
    rows inside it, so each file covers a key range of its own and Parquet min/max
    statistics can skip files and row groups. ``split_by`` extends the range key so a
    key holding a large share of all rows is spread over consecutive tasks instead of
    landing in one.
    """
    keys = [*by, *split_by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


class TableStore:
    """Reporting tables under one root folder, published through a commit log."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def write(self, run_id: str, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              cluster_by: Sequence[str] = (), split_by: Sequence[str] = (),
              counts: Mapping[str, Column] | None = None, counted: dict[str, int] | None = None) -> DataFrame:
        """Write a new version of ``name`` for this run and return it as read back.

        The aggregates in ``counts`` are computed in one scan of what was written, and added to ``counted``.
        (Spark's own observed metrics would save that scan, but a session that used them can't run
        Spark ML any more: they leave an object in it that can't be sent to tasks.)

        ``cluster_by`` stores rows range-partitioned and sorted by those columns;
        ``partition_by`` adds Hive-style folders (for month partitions).
        """
        path = self.version_path(name, run_id)
        out = clustered(df, [*partition_by, *cluster_by], split_by) if cluster_by or partition_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.parquet(path)
        if counts:
            counted.update(written.agg(*[col.alias(key) for key, col in counts.items()]).first().asDict())
        return written

    def write_parts(self, run_id: str, name: str, df: DataFrame, part_col: str,
                    touched: Sequence[str]) -> dict[str, str | None]:
        """Write new versions of the parts ``touched`` (values of ``part_col``).

        ``df`` holds the complete new content of exactly those parts. Returns, per
        touched part, the folder of its new version, or None when it is now empty.
        The part column itself is not stored in the files.
        """
        path = self.version_path(name, run_id)
        # One file per part, or several for a large one, instead of one per task and part.
        df.hint("rebalance", part_col).write.mode("errorifexists").partitionBy(part_col).parquet(path)
        written = set(self._subfolders(path))
        prefix = f"{part_col}="
        return {
            part: f"{path}/{prefix}{part}" if f"{prefix}{part}" in written else None
            for part in touched
        }

    def _folder(self, path: str):
        """The file system of a folder and its entries; none if it doesn't exist."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, list(fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _subfolders(self, path: str) -> list[str]:
        return [st.getPath().getName() for st in self._folder(path)[1] if st.isDirectory()]

    def commit(self, run_id: str, names: Sequence[str], parts: dict[str, dict[str, str | None]] | None = None,
               status: str = "succeeded") -> None:
        """Publish this run's versions of ``names`` (and of table parts) in one manifest.

        ``status`` is stored with it, so that a run that wrote its tables but failed its checks can
        be told apart later.
        """
        manifest = {"run_id": run_id, "status": status, "tables": {n: self.version_path(n, run_id) for n in names},
                    "parts": parts or {}}
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs, _ = self._folder(self.root)
        # The final name appears only with its whole content.
        hidden = path(f"{self.commits_path}/_{uuid.uuid4().hex}")
        out = fs.create(hidden, False)
        out.write(json.dumps(manifest).encode())
        out.close()
        if not fs.rename(hidden, path(f"{self.commits_path}/{time.time_ns():020d}-{uuid.uuid4().hex}.json")):
            raise OSError(f"run {run_id} could not be published under {self.commits_path}")

    def manifests(self) -> list[dict]:
        """All commits, oldest first. Only a missing folder counts as none; errors are raised."""
        fs, entries = self._folder(self.commits_path)
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        found = []
        for name, file in sorted(((st.getPath().getName(), st.getPath()) for st in entries), key=lambda x: x[0]):
            if name.endswith(".json") and not name.startswith("_"):
                stream = fs.open(file)
                found.append(json.loads(read(stream, "UTF-8")))
                stream.close()
        return found

    def run_status(self, run_id: str) -> str | None:
        """How a published run ended; None if it published nothing."""
        return next((m["status"] for m in self.manifests() if m["run_id"] == run_id), None)

    def known_parts(self, name: str) -> dict[str, str | None]:
        """Folder of the latest version of every part of ``name`` ever written; None for empty ones."""
        latest: dict[str, str | None] = {}
        for manifest in self.manifests():
            latest |= manifest["parts"].get(name, {})
        return latest

    def current_parts(self, name: str) -> dict[str, str]:
        """Folder of the latest version of every non-empty part of ``name``."""
        return {part: path for part, path in self.known_parts(name).items() if path is not None}

    def stored_bytes(self, name: str) -> int:
        """Size of the current parts of a table kept in parts."""
        fs, _ = self._folder(self.root)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return sum(fs.getContentSummary(path(part)).getLength() for part in self.current_parts(name).values())

    def current_path(self, name: str) -> str | None:
        return next((m["tables"][name] for m in reversed(self.manifests()) if name in m["tables"]), None)

    def exists(self, name: str) -> bool:
        return any(name in m["tables"] or name in m["parts"] for m in self.manifests())

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed version of ``name`` (all parts of a table kept in parts)."""
        path = self.current_path(name)
        if path is not None:
            return self.spark.read.parquet(path)
        parts = self.current_parts(name)
        if parts:
            return self.spark.read.parquet(*parts.values())
        if schema is not None and self.exists(name):
            return self.spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no committed version of table {name} under {self.root}")

    def read_parts(self, name: str, parts: Sequence[str], schema: T.StructType) -> DataFrame:
        """Only the given parts of a table kept in parts (absent parts contribute nothing)."""
        current = self.current_parts(name)
        paths = [current[p] for p in parts if p in current]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df
