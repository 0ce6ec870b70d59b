"""Test interrupting and resuming a multi-stage pipeline run."""

from pathlib import Path

import pytest

from tests.helpers import Stopped, collect_sorted_rows
from tests.llm.corpus import documents
from wardmart.llm.stages import run_stages


class StageRecorder:
    """Run stages that each drop one doc_id, recording executions and intermediate file paths."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.ran = []
        self.intermediate = []
        self.stop_in = None
        docs_df = documents(spark, enumerate("abcd"))
        docs_df.write.parquet(f"{folder}/documents.parquet")

    def run(self):
        self.ran.clear()
        stages = [(f"without_{doc_id}", self._dropping(doc_id)) for doc_id in range(3)]
        return list(
            run_stages(self.spark, stages, str(self.folder), f"{self.folder}/out [1]")
        )

    def _dropping(self, doc_id):
        def stage(_spark, docs_df, _tables, scratch):
            self.ran.append(doc_id)
            filtered_df = scratch.pin(docs_df.filter(docs_df.doc_id != doc_id))
            self.intermediate += [
                Path(url.removeprefix("file:")) for url in filtered_df.inputFiles()
            ]
            assert self.intermediate[-1].exists()
            if self.stop_in == doc_id:
                raise Stopped
            return filtered_df

        return stage


def test_interrupted_run_resumes_and_cleans_up_intermediate_tables(spark, tmp_path):
    recorder = StageRecorder(spark, tmp_path)
    recorder.stop_in = 1
    with pytest.raises(Stopped):
        recorder.run()

    recorder.stop_in = None
    outputs = recorder.run()
    assert recorder.ran == [1, 2]
    assert [output.rows.count() for output in outputs] == [3, 2, 1]
    assert not any(path.exists() for path in recorder.intermediate)

    assert collect_sorted_rows(recorder.run()[-1].rows, "doc_id", "text") == [(3, "d")]
    assert recorder.ran == []


def test_reruns_incomplete_stage_and_downstream_stages(spark, tmp_path):
    recorder = StageRecorder(spark, tmp_path)
    Path(recorder.run()[1].path, "_COMPLETE").unlink()
    assert collect_sorted_rows(recorder.run()[-1].rows, "doc_id") == [(3,)]
    assert recorder.ran == [1, 2]
