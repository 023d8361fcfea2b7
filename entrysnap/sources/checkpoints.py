"""Where jobs keep intermediate and side-effect output: below the shared
folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster must name. Without a cluster one
    below the temporary folder will do."""
    d = checkpoint_dir(spark)
    if not d and spark.sparkContext.master.split("[")[0] == "local":
        d = tempfile.mkdtemp(prefix="entrysnap-checkpoints-")
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/entrysnap-{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the finished files, so a lost executor costs no
    recomputation and every step sees the same rows. Tables of long texts are best
    stored with ``compression`` 'zstd'."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
