"""Read input tables (``<folder>/<name>.parquet``, a file or directory) with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardmart.sources.schemas import INPUT_SCHEMAS

# By default, Spark skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one of the input tables as files are added to it."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        INPUT_SCHEMAS[name]
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that reads each file once, however late it arrives."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
