"""A side-effect collector for per-row callbacks: each partition's rows land in one Parquet
file of a shared folder, written through pyarrow's file systems (local, HDFS, object stores).

A retried task rewrites its partition's file under the same name, so every input row is
held exactly once when the job ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq


class PartitionFileCollector:
    """Collects rows as ``folder/part-<partition>.parquet``; picklable, for executors."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder = folder.rstrip("/")
        self.columns = columns

    def _fs(self):
        from pyarrow import fs
        uri = self.folder
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        return fs.FileSystem.from_uri(uri)

    def __call__(self, rows: Iterator) -> None:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        data = {c: [] for c in self.columns}
        for row in rows:
            for c in self.columns:
                data[c].append(row[c])
        if not data[self.columns[0]]:
            return  # a file without rows would have columns without types
        filesystem, base = self._fs()
        filesystem.create_dir(base, recursive=True)
        tmp = f"{base}/.part-{part:05d}-{attempt}.tmp"
        with filesystem.open_output_stream(tmp) as out:
            pq.write_table(pa.table(data), out)
        filesystem.move(tmp, f"{base}/part-{part:05d}.parquet")
