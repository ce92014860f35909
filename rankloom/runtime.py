"""Session-level helpers: checkpoint folder, scratch paths, partition counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class GraphDataError(ValueError):
    """Raised when input text or tables break the rules of their format."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session is configured with.

    Lineage is cut by writing to this folder, so it must be on storage every
    executor can reach (HDFS, S3, ...).  It is read from the session and never
    invented here.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running iterative jobs"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/rankloom-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored rows."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that owns it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    _, jpath, fs = _fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    _, jpath, fs = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def path_beside(path: str, label: str) -> str:
    """A fresh path in the folder that holds ``path``."""
    return f"{path.rstrip('/')}.{label}-{uuid.uuid4().hex[:12]}"


def replace_path(spark: SparkSession, new: str, path: str) -> None:
    """Rename ``new`` to ``path``; what stood there moves to ``<path>.before-<id>`` and is kept.

    If the second renaming fails, the earlier one is undone.
    """
    jvm, target, fs = _fs(spark, path)
    source, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path_beside(path, "before")))
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, aside):
        raise OSError(f"cannot move {path} aside")
    if not fs.rename(source, target):
        if replaced:
            fs.rename(aside, target)
        raise OSError(f"cannot rename {new} to {path}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """Complete numbered versions under ``root`` (sub-folders ``00001``, ... holding ``marker``)."""
    jvm, jpath, fs = _fs(spark, root)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    found = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
                found.append(name)
    return sorted(found)


def next_version(spark: SparkSession, root: str) -> str:
    """Path of the next numbered version under ``root``; earlier versions are kept."""
    jvm, jpath, fs = _fs(spark, root)
    taken = []
    if fs.exists(jpath):
        taken = [
            int(st.getPath().getName())
            for st in fs.listStatus(jpath)
            if st.isDirectory() and st.getPath().getName().isdigit()
        ]
    return f"{root.rstrip('/')}/{(max(taken) + 1 if taken else 1):05d}"


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str:
    found = versions(spark, root, marker)
    if not found:
        raise FileNotFoundError(f"no complete version under {root}")
    return f"{root.rstrip('/')}/{found[-1]}"


def mark_complete(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> None:
    jvm, jpath, fs = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, marker), True).close()
