"""Copy a Parquet dataset without decoding and re-encoding its rows."""

import os
import shutil
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from wardmart.filesystem import touch, url


def copy_dataset(source_df: DataFrame, path: str) -> None:
    """Copy ``source_df`` to a new directory. It must contain all rows and columns of its files.

    On a mounted file system, tasks copy the files byte for byte. Other storage systems are only
    accessible through Spark's readers and writers, so the rows are rewritten instead.
    """
    spark = source_df.sparkSession
    uris = [
        urlsplit(uri) for uri in (url(spark, path), *sorted(source_df.inputFiles()))
    ]
    target_dir, *files = (unquote(uri.path) for uri in uris)
    if not files or any(uri.scheme != "file" for uri in uris):
        source_df.write.parquet(path)
        return

    def copy_file(indexed_file: tuple[int, str]) -> None:
        # Readers ignore hidden files, so a failed or retried task never exposes a partial copy.
        index, source_path = indexed_file
        temp_path = shutil.copyfile(source_path, f"{target_dir}/.{uuid.uuid4().hex}")
        os.replace(temp_path, f"{target_dir}/part-{index:05d}.parquet")

    os.makedirs(target_dir)
    sc = spark.sparkContext
    sc.parallelize(enumerate(files), min(len(files), sc.defaultParallelism)).foreach(
        copy_file
    )
    touch(spark, f"{path}/_SUCCESS")
