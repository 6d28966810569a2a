"""Parquet table layouts used by the jobs: per-batch partitions and whole-table swaps."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER_PREFIX = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (idempotent)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def date_in_order(spark: SparkSession, folders: list[str]) -> None:
    """Date the files of each folder one second after those of the folder before, up to now.

    File streams read the oldest files first.  A file system that keeps no given
    times is refused, because the order would be lost.
    """
    start = int(time.time() - len(folders)) * 1000
    for i, folder in enumerate(folders):
        fs, path = _fs(spark, folder)
        for status in fs.listStatus(path):
            fs.setTimes(status.getPath(), start + 1000 * i, -1)
            if fs.getFileStatus(status.getPath()).getModificationTime() != start + 1000 * i:
                raise RuntimeError(f"the file system of {folder} does not keep file times")


def write_batch_partition(df: DataFrame, root: str, batch_id: int) -> str:
    """Write ``df`` as partition ``batch_id`` of ``root``, replacing that partition only.

    A replayed micro-batch rewrites exactly its own partition, so the table ends
    the same whether a batch ran once or several times.
    """
    target = f"{root}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(target)
    return target


def read_batches_before(spark: SparkSession, root: str, batch_id: int | None, schema) -> DataFrame:
    """Rows of partitions with batch_id below ``batch_id`` (all when None); empty if none exist."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if batch_id is not None:
        df = df.where(df["batch_id"] < batch_id)
    return df


def replace_table(df: DataFrame, root: str, beside: dict[str, DataFrame] | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``root`` and switch readers to it at once.

    The snapshot is written in full to a fresh folder; only then is a new
    pointer file naming it created (written aside, then renamed into place).
    Readers follow the newest pointer, so a failed write leaves the previous
    snapshot current, never a half-written table, and nothing is deleted.
    Tables in ``beside`` belong to the snapshot and are published with it; see
    ``read_beside``.
    """
    spark = df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    snap = f"{root}/snapshots/{stamp}"
    df.write.mode("errorifexists").parquet(snap)
    for name, extra in (beside or {}).items():
        extra.write.mode("errorifexists").parquet(f"{snap}-{name}")
    fs, final = _fs(spark, f"{root}/{POINTER_PREFIX}{stamp}")
    _, tmp = _fs(spark, f"{root}/.pending-{stamp}")
    out = fs.create(tmp, False)
    out.write(bytearray(snap.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish snapshot {snap}")
    return snap


def current_snapshot(spark: SparkSession, root: str) -> str:
    """The folder of the current (newest published) snapshot of table ``root``."""
    fs, base = _fs(spark, root)
    names = sorted(
        str(st.getPath().getName()) for st in fs.listStatus(base)
        if str(st.getPath().getName()).startswith(POINTER_PREFIX)
    )
    if not names:
        raise FileNotFoundError(f"table {root} has no published snapshot")
    _, pointer = _fs(spark, f"{root}/{names[-1]}")
    stream = fs.open(pointer)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return str(reader.readLine())
    finally:
        stream.close()


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot of table ``root``."""
    return spark.read.parquet(current_snapshot(spark, root))


def read_beside(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table published as ``name`` with the current snapshot of ``root``, if there is one."""
    path = f"{current_snapshot(spark, root)}-{name}"
    return spark.read.parquet(path) if path_exists(spark, path) else None
