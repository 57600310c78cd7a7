"""File-system helpers that work on any Hadoop-compatible store.

Paths go through the JVM's Hadoop ``FileSystem`` so the same code runs against
a local folder in tests and a shared cluster store (HDFS, object storage) in
production.  Scratch output lives under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared by all executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file that appears whole or not at all."""
    fs, p = _path(spark, path)
    _, part = _path(spark, f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, p):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a store every executor can reach.  Jobs that
    materialise intermediate tables or keep streaming progress write below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pitchline/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of ``job`` and read back.

    For steps of a loop this is safer than ``checkpoint()``, which keeps the
    size Spark estimated for the plan: joins multiply estimates, so after some
    ten steps the number itself takes longer to compute than the data.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared root, once."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/pitchline/rdd-checkpoints")
    return root


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files below ``paths`` (name, size, modification time), so a
    store derived from them can tell when its inputs changed."""
    import hashlib

    h = hashlib.sha1()
    for path in paths:
        fsys, p = _path(spark, path)
        if not fsys.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        it = fsys.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode("utf-8"))
    return h.hexdigest()[:16]
