"""Tables on shared storage: input tables, run folders and saved stages.

Intermediate tables go to the folder the cluster names in
``spark.checkpoint.dir``, so any executor can read them after another was
lost and a later run can start from them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    can reach.  Only in local mode, where every executor runs on this
    machine, is a fresh local folder set when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heldout-local-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's outputs under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/heldout-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` and returns the table read back.

    Refuses to overwrite: an existing ``path`` fails the write.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Saves a stage's table and reads it back, cutting the lineage there."""
    return save_table(df, path)
