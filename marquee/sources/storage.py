"""Where jobs write, and small file-system checks made through Hadoop.

Outputs go under one root folder.  It is taken from the session: the
``spark.marquee.output.dir`` setting when present, else a ``marquee`` folder in
the SQL warehouse directory, which on a cluster is shared storage.  Lineage is
cut with ``checkpoint()`` into the folder named by ``spark.checkpoint.dir``;
only when the session names none is one set beside the outputs.

File checks go through Hadoop's ``FileSystem`` so they work the same on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.marquee.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables and fragments."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/marquee"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set beside the outputs if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def fresh_name(prefix: str) -> str:
    """A folder name no earlier run has used."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly under ``path``; none when it is missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote itself in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{fresh_name(name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
