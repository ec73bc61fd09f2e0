"""A folder of model tables with atomic, append-only commits.

Every table version is written to a fresh folder and becomes visible only
when a manifest naming it is committed. A manifest is written to a hidden
temporary file and then renamed into place, which is atomic on HDFS, object
stores with rename support and local disks. Readers always see the last
committed manifest, so a job that stops half-way leaves the previous model
in force, and nothing is ever deleted.

Stage records (one small file per finished table of a run) let a restarted
job reuse the tables it already wrote instead of writing them again.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def work_root(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When a local session has neither, a new private folder is made and
    set as the context's checkpoint folder. On a cluster the executors would each
    write to their own disks there, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}"


class TableStore:
    """Model tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # File-system helpers -------------------------------------------------------------
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def size(self, path: str) -> int:
        """Bytes of all files under ``path``."""
        return self._fs(path).getContentSummary(self._Path(path)).getLength()

    def fingerprint(self, paths: list[str]) -> str:
        """Sizes and modification times of input files, to tell one export from the next."""
        parts = []
        for path in paths:
            fs = self._fs(path)
            p = self._Path(path)
            if not fs.exists(p):
                parts.append(f"{path}:missing")
                continue
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
        return "|".join(parts)

    def _write_text_atomically(self, path: str, text: str) -> None:
        fs = self._fs(path)
        final = self._Path(path)
        tmp = self._Path(f"{final.getParent().toString()}/.{final.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise IOError(f"could not commit {path}")

    def _read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _list(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs(folder).listStatus(self._Path(folder)))

    # Table versions ------------------------------------------------------------------
    def write_table(self, df: DataFrame, table: str, partition_by: Optional[str] = None) -> str:
        """Write one table version to a new folder and return that folder."""
        folder = f"{self.root}/data/{table}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(folder)
        return folder

    def complete(self, folder: str) -> bool:
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def read_table(self, manifest: dict, table: str) -> DataFrame:
        """Read the version of ``table`` named by ``manifest``."""
        entry = manifest["tables"][table]
        if isinstance(entry, str):
            return self.spark.read.parquet(entry)
        frames = [
            self.spark.read.parquet(path).withColumn("period_year", F.lit(int(year)).cast("int"))
            for year, path in sorted(entry.items())
        ]
        if not frames:
            raise ValueError(f"table {table} has no partitions")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame, allowMissingColumns=True)
        return out

    def partitions(self, folder: str, column: str = "period_year") -> dict[str, str]:
        """Per-value subfolders of a table written with ``partitionBy(column)``."""
        prefix = f"{column}="
        return {
            name[len(prefix):]: f"{folder}/{name}"
            for name in self._list(folder)
            if name.startswith(prefix)
        }

    def replace_folder(self, finished: str, target: str) -> Optional[str]:
        """Put a finished folder in the place of ``target``; returns where the earlier contents are kept.

        Both steps are renames, so readers find the old or the new contents, or for a
        moment none, but never a mixture.
        """
        fs, place = self._fs(target), self._Path(target)
        earlier = None
        if fs.exists(place):
            earlier = f"{self.root}/replaced/{place.getName()}-{uuid.uuid4().hex[:12]}"
            fs.mkdirs(self._Path(earlier).getParent())
            if not fs.rename(place, self._Path(earlier)):
                raise IOError(f"could not set {target} aside")
        if not fs.rename(self._Path(finished), place):
            if earlier:
                fs.rename(self._Path(earlier), place)
            raise IOError(f"could not replace {target}")
        return earlier

    # Stage records of a run ------------------------------------------------------------
    def stage_done(self, run_key: str, table: str) -> Optional[str]:
        """Folder of ``table`` if this run already finished writing it."""
        path = f"{self.root}/runs/{run_key}/{table}.json"
        if not self.exists(path):
            return None
        folder = json.loads(self._read_text(path))["folder"]
        return folder if self.complete(folder) else None

    def record_stage(self, run_key: str, table: str, folder: str) -> None:
        self._write_text_atomically(f"{self.root}/runs/{run_key}/{table}.json", json.dumps({"folder": folder}))

    def stage(self, run_key: str, table: str, build: Callable[[], DataFrame], partition_by: Optional[str] = None) -> str:
        """Write ``table`` unless this run already did; returns its folder."""
        folder = self.stage_done(run_key, table)
        if folder is None:
            folder = self.write_table(build(), table, partition_by)
            self.record_stage(run_key, table, folder)
        return folder

    # Manifests -------------------------------------------------------------------------
    def commit(self, manifest: dict) -> dict:
        """Make ``manifest`` the current state of the store."""
        name = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
        self._write_text_atomically(f"{self.root}/manifests/{name}", json.dumps(manifest, sort_keys=True))
        return manifest

    def current(self) -> Optional[dict]:
        """The last committed manifest, or None for an empty store."""
        names = [n for n in self._list(f"{self.root}/manifests") if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return None
        return json.loads(self._read_text(f"{self.root}/manifests/{names[-1]}"))
