"""Versioned tables on plain files, for incremental merges and stream sinks.

A :class:`VersionLog` folder holds ``version=N/<attempt>/`` sub-folders. A
version counts once one of its attempts wrote its commit marker; unfinished
attempts are ignored (and never deleted), and writing a version that already
committed is a no-op, so replaying a batch changes nothing.

Keyed tables are upsert logs: each version stores the full new rows of the
keys it touched, and the current table keeps, per key, the rows of the
highest version holding that key. Every tenth version also takes over the rows
of all other keys, so the current table never needs more than ten versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.sinks import fs

COMMIT_MARKER = "_COMMITTED"
#: Versions whose number this divides hold their keyed tables whole.
WHOLE_EVERY = 10


class VersionLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/version={version:08d}"

    def committed_attempt(self, version: int) -> str | None:
        base = self._version_dir(version)
        for attempt in fs.list_dirs(self.spark, base):
            if fs.exists(self.spark, f"{base}/{attempt}/{COMMIT_MARKER}"):
                return f"{base}/{attempt}"
        return None

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self.path):
            if name.startswith("version="):
                v = int(name.split("=", 1)[1])
                if self.committed_attempt(v):
                    out.append(v)
        return sorted(out)

    def next_version(self) -> int:
        v = self.versions()
        return (v[-1] + 1) if v else 1

    def write(self, version: int, parts: dict[str, DataFrame], keyed: dict[str, list[str]] | None = None) -> bool:
        """Write all parts of a version and commit it; False if it was already committed.

        ``keyed`` names the keys of the parts that :meth:`latest` reads.
        """
        if self.committed_attempt(version):
            return False
        attempt = f"{self._version_dir(version)}/{uuid.uuid4().hex[:12]}"
        for name, df in parts.items():
            df.write.parquet(f"{attempt}/{name}")
            if keyed and name in keyed and version % WHOLE_EVERY == 0:
                touched = self.spark.read.schema(df.schema).parquet(f"{attempt}/{name}").select(*keyed[name]).distinct()
                others = self.latest(name, df.schema, keyed[name]).join(touched, keyed[name], "left_anti")
                others.select(*df.columns).write.mode("append").parquet(f"{attempt}/{name}")
        fs.touch(self.spark, f"{attempt}/{COMMIT_MARKER}")
        return True

    def read(self, name: str, schema: str | StructType, since: int = 0) -> DataFrame:
        """All committed rows of one part from version ``since`` on, with their ``_version``."""
        paths = [f"{a}/{name}" for v in self.versions() if v >= since and (a := self.committed_attempt(v))]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("_version", F.lit(0))
        df = self.spark.read.schema(schema).parquet(*paths)
        version = F.regexp_extract(F.col("_metadata.file_path"), r"version=([0-9]+)/", 1).cast("int")
        return df.withColumn("_version", version)

    def latest(self, name: str, schema: str | StructType, keys: list[str]) -> DataFrame:
        """Per key, the rows of the highest version holding that key."""
        rows = self.read(name, schema, max((v for v in self.versions() if v % WHOLE_EVERY == 0), default=0))
        w = Window.partitionBy(*keys)
        return rows.withColumn("_top", F.max("_version").over(w)).filter(F.col("_top") == F.col("_version")).drop(
            "_top", "_version"
        )
