"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feetrace.storage.paths import Folder, SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="feetrace-"))
    return folder or sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: Folder | None = None
) -> SharedPath:
    """Return `output` as a `SharedPath`, or a new scratch path if it is None."""
    if output is not None:
        return SharedPath(spark, output)
    return SharedPath(spark, get_shared_folder(spark)) / f"feetrace-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage to avoid recomputation and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet.

    More expensive to write than `materialize`, but provides size statistics and column pruning.
    """
    folder = str(resolve_output_folder(rows.sparkSession))
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
