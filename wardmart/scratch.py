"""Scratch space on the cluster's shared storage, so results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardmart.filesystem import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{_get_shared_folder(spark).rstrip('/')}/wardmart-{purpose}-{uuid.uuid4().hex}"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardmart-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A dedicated folder for intermediate tables.

    As a context manager, it deletes the folder on exit, so write any dependent results first.
    Otherwise, the folder is retained so results can be read later.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back.

        This truncates the lineage and makes partition-dependent values stable.
        It also gives Spark accurate size statistics: a join broadcasts the result only below
        ``spark.sql.autoBroadcastJoinThreshold``. Above it, both sides are reshuffled, which
        is the plan shape that lets adaptive query execution split skewed partitions.
        """
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        file_system, scratch_path = resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(scratch_path, True)


def materialize_result(
    spark: SparkSession, compute: Callable[[ScratchSpace], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    with ScratchSpace(spark) as scratch:
        return ScratchSpace(spark).pin(compute(scratch))
