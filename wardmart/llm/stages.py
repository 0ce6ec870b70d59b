"""Run corpus pipeline stages in sequence, checkpointing each so an interrupted run can resume."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardmart.filesystem import escape_glob, find, touch
from wardmart.llm.tables import read_table
from wardmart.scratch import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str, ScratchSpace], DataFrame]

_COMPLETE = "_COMPLETE"


class StageOutput(NamedTuple):
    """A stage's result and the plain Parquet directory where it is stored."""

    name: str
    path: str
    rows: DataFrame


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
) -> Iterator[StageOutput]:
    """Run the stages on the ``documents`` table in ``input_dir``, writing each result.

    A stage already completed under ``output_dir`` is read back instead of rerun, so use one output
    directory per corpus. Each attempt writes to a new directory named after its input. Nothing is
    overwritten, and deleting a stage's directory also causes the downstream stages to rerun.
    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, input_dir, "documents")
    upstream_id = "documents"
    for name, stage in stages:
        stage_dir = f"{output_dir.rstrip('/')}/{name}"
        if completion_markers := find(spark, stage_dir, f"{upstream_id}-*/{_COMPLETE}"):
            path = min(completion_markers).rpartition("/")[0]
        else:
            path = f"{stage_dir}/{upstream_id}-{uuid.uuid4().hex[:12]}"
            with ScratchSpace(spark) as scratch:
                stage(spark, docs, input_dir, scratch).write.parquet(path)
            touch(spark, f"{path}/{_COMPLETE}")
        docs = spark.read.parquet(escape_glob(path))
        upstream_id = path.rpartition("-")[2]
        yield StageOutput(name, path, docs)
