"""An append-only table of per-batch outputs with exactly-once commits.

A streaming job's ``foreachBatch`` hands every micro-batch to
:meth:`BatchLog.write`, which stores it under ``<root>/<part>/b<batch>-<attempt>``
and commits it by writing a marker last.  A batch already committed (for
example replayed after a restart) is skipped, and an attempt that died
before its marker is ignored by readers, so nothing is lost, doubled or
deleted.  Readers see the union of committed batches with a ``batch_id``
column, from which current values are taken per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self, part: str) -> dict[int, str]:
        """Committed folders of ``part`` by batch id (the first commit of each batch wins)."""
        jvm, fs = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}")
        out: dict[int, str] = {}
        if not fs.exists(folder):
            return out
        for st in sorted(fs.listStatus(folder), key=lambda s: s.getPath().getName()):
            name = st.getPath().getName()
            if not (st.isDirectory() and name.startswith("b")):
                continue
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
                continue
            batch = int(name[1:].split("-")[0])
            out.setdefault(batch, st.getPath().toString())
        return out

    def is_committed(self, batch_id: int, part: str) -> bool:
        return batch_id in self.committed(part)

    def write(self, batch_id: int, parts: dict[str, DataFrame]) -> bool:
        """Store every part of one batch; returns False when the batch was already stored."""
        first = next(iter(parts))
        if self.is_committed(batch_id, first):
            return False
        jvm, fs = self._fs()
        attempt = uuid.uuid4().hex[:12]
        folders = {}
        for part, df in parts.items():
            folder = f"{self.root}/{part}/b{batch_id:010d}-{attempt}"
            df.write.mode("errorifexists").parquet(folder)
            folders[part] = folder
        # Commit the later parts first so the first part's marker seals the batch.
        for part in list(parts)[::-1]:
            fs.create(jvm.org.apache.hadoop.fs.Path(folders[part], COMMIT_MARKER), True).close()
        return True

    def read(self, part: str, schema: str) -> DataFrame:
        """All committed batches of ``part`` in one scan, with their ``batch_id``."""
        found = self.committed(part)
        if not found:
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/b([0-9]+)-[0-9a-f]+/", 1)
        return (
            self.spark.read.schema(schema)
            .parquet(*[found[b] for b in sorted(found)])
            .withColumn("batch_id", batch.cast("long"))
        )

    def last(self, part: str, schema: str) -> DataFrame:
        """The rows of the newest committed batch of ``part`` alone."""
        found = self.committed(part)
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(found[max(found)])

    def latest(self, part: str, schema: str, key: list[str]) -> DataFrame:
        """The newest row of every key over all committed batches."""
        rows = self.read(part, schema)
        values = [c for c in rows.columns if c not in key and c != "batch_id"]
        newest = rows.groupBy(*key).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])

