"""An append-only table of versioned cells with a commit log.

Data of each commit lives in its own folder ``data/commit=<n>``; a commit
becomes visible only when its entry lands in ``_log``. A reader sees the
commits from the newest ``replace`` on. That gives what the jobs need on
plain Parquet:

* appends that are all-or-nothing (a crashed write leaves an unlogged
  folder that nobody reads),
* atomic replacement (compaction, model overwrite) that never rewrites the
  files being read: the new generation is written beside the old one and
  the log entry swaps it in,
* a ledger of the source batches (files) each commit holds, so an import
  can skip what is already committed when it is restarted or rerun.

The log is a folder of small JSON files, one per commit, read and written
through Hadoop's FileSystem API, so it works on any file system Spark can
write to; each entry is written under a temporary name and renamed into
place. One writer per table at a time is assumed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

class CellTable:
    """A versioned table at ``path`` holding rows of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    # -- log ---------------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.path}/_log"

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/commit={folder}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop_path

    def log(self) -> list[dict]:
        """The commit entries, oldest first (small metadata, read to the driver)."""
        fs, folder = self._fs(self._log_path())
        if not fs.exists(folder):
            return []
        io = self.spark._jvm.org.apache.commons.io.IOUtils
        entries = []
        for status in fs.listStatus(folder):
            if not status.getPath().getName().endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                entries.append(json.loads(io.toString(stream, "UTF-8")))
            finally:
                stream.close()
        return sorted(entries, key=lambda e: e["commit"])

    def _write_entry(self, entry: dict) -> None:
        fs, _ = self._fs(self._log_path())
        jvm = self.spark._jvm
        final = jvm.org.apache.hadoop.fs.Path(f"{self._log_path()}/{entry['commit']:020d}.json")
        temp = jvm.org.apache.hadoop.fs.Path(f"{self._log_path()}/.{uuid.uuid4().hex}.tmp")
        out = fs.create(temp, False)
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(temp, final):
            raise RuntimeError(f"commit {entry['commit']} of {self.path} already exists")

    def _live_folders(self, log: list) -> list[str]:
        live: list[str] = []
        for entry in log:
            if entry["kind"] == "replace":
                live = []
            live.append(entry["folder"])
        return live

    def _ledger_path(self, folder: str) -> str:
        return f"{self.path}/ledger/commit={folder}"

    def committed_batches(self) -> DataFrame:
        """``batch_id`` of every source batch held by a logged commit, read
        from the per-commit ledgers (a replace keeps earlier imports
        counted: their files stay imported)."""
        paths = [self._ledger_path(e["folder"]) for e in self.log() if e["has_ledger"]]
        if not paths:
            return self.spark.range(0).select(F.col("id").alias("batch_id"))
        return self.spark.read.schema("batch_id long").parquet(*paths)

    def has_source(self, source: str) -> bool:
        return any(e.get("source") == source for e in self.log())

    def next_commit(self) -> int:
        """The number that the next commit gets; it only ever rises."""
        log = self.log()
        return log[-1]["commit"] + 1 if log else 0

    # -- read and write ----------------------------------------------------
    def read(self) -> DataFrame:
        """All rows of the live commits."""
        live = self._live_folders(self.log())
        if not live:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            )
        paths = [self._data_path(c) for c in live]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, df: DataFrame, kind: str, batch_col: str | None, source) -> int:
        commit = self.next_commit()
        # A folder of its own for each attempt: writers that meet at one commit
        # number can't overwrite each other, and the log names the one that won.
        folder = f"{commit}-{uuid.uuid4().hex[:12]}"
        data = self._data_path(folder)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(data)
        if batch_col is not None:
            written = self.spark.read.schema(self.schema).parquet(data)
            written.select(F.col(batch_col).alias("batch_id")).distinct().write.parquet(self._ledger_path(folder))
        # The log entry is the commit point: until it lands, readers and
        # the ledger ignore the folders written above.
        self._write_entry(
            {
                "commit": commit,
                "folder": folder,
                "kind": kind,
                "has_ledger": batch_col is not None,
                "source": source,
                "committed_at_ms": int(time.time() * 1000),
            }
        )
        return commit

    def append(self, df: DataFrame, batch_col: str | None = None, source: str | None = None) -> int:
        """Add ``df``'s rows as one commit. ``batch_col`` names the column of
        source batch (file) ids to record in the ledger; ``source`` tags the
        commit for idempotent writers such as a stream's epoch."""
        return self._commit(df, "append", batch_col, source)

    def replace(self, df: DataFrame, source: str | None = None) -> int:
        """Make ``df`` the whole table in one commit; older files stay in
        place and are no longer read."""
        return self._commit(df, "replace", None, source)
