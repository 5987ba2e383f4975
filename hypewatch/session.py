"""Session helpers: materializing small intermediate results once."""

import tempfile
import uuid

from pyspark.sql import DataFrame


def checkpoint_dir(spark) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def new_folder(spark) -> str:
    """Path of a new folder under the shared checkpoint folder.

    A local session that names no such folder gets one of this machine's own.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="hypewatch-")
    return f"{base.rstrip('/')}/hypewatch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results reused many times.

    Used for day- and model-level tables (the daily panel, model rows,
    residuals, sketch summaries) that several branches of one plan read.
    The table is written once as Parquet under the shared checkpoint folder
    (``spark.checkpoint.dir``) and read back, so later stages neither redo
    the raw parsing behind it nor lose it with an executor. Without a
    checkpoint folder it is cached instead, and a lost block is recomputed.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        return df.persist()
    path = f"{base.rstrip('/')}/hypewatch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
