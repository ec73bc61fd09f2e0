"""Intermediate tables of an operator, written to the shared work folder.

Writing a step cuts the lineage, so that a lost executor never repeats the
steps before it, and gives later joins an exchange of their own, which
adaptive execution can split when a key is hot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.storage import work_root

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_root(spark, f"{name}-{uuid.uuid4().hex}")
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from there; its shuffle files are freed at once."""
        folder = f"{self.root}/{self._written}"
        self._written += 1
        before = self.spark.conf.get(_FREE_SHUFFLES, None)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(folder)
        finally:
            if before is None:
                self.spark.conf.unset(_FREE_SHUFFLES)
            else:
                self.spark.conf.set(_FREE_SHUFFLES, before)
        kept = self.spark.read.schema(df.schema).parquet(folder)
        kept._workspace_folder = folder
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace wrote and that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table._workspace_folder)
            path.getFileSystem(conf).delete(path, True)
