"""End-to-end pipeline tests on a synthetic corpus designed to exercise every stage."""

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.helpers import collect_multiset, make_dataframe
from tests.llm.corpus import (
    documents,
    replace_random_words,
    add_toxic_words,
    random_text,
)

CLEAN, TOXIC = range(200), range(200, 260)
COPY, NEAR_COPY, QUOTING, NULL_TEXT, EMPTY_TEXT = range(300, 305)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    texts_by_id = {
        doc_id: f"{random_text(rng, 60)}\n{random_text(rng, 60)}" for doc_id in CLEAN
    }
    texts_by_id |= {
        doc_id: add_toxic_words(rng, random_text(rng, 80)) for doc_id in TOXIC
    }
    return texts_by_id | {
        COPY: texts_by_id[0],
        NEAR_COPY: replace_random_words(rng, texts_by_id[1].replace("\n", " "), 1),
        QUOTING: f"own words\n{texts_by_id[2].splitlines()[1]}",
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        None: random_text(rng, 20),
    }


def write_tables(spark, input_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    make_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, scratch, tmp_path, texts, encode_whole
):
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    input_dir = write_tables(spark, tmp_path, [*rows, rows[5]], labels)
    docs = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = scratch.pin(stage(spark, docs, input_dir))
        stage_outputs[name] = docs.collect()

    doc_ids = {
        name: [row.doc_id for row in output_rows]
        for name, output_rows in stage_outputs.items()
    }
    assert texts.keys() - set(doc_ids["toxicity"]) == set(TOXIC)
    assert set(doc_ids["toxicity"]) - set(doc_ids["line_dedup"]) == {COPY}
    assert set(doc_ids["line_dedup"]) - set(doc_ids["near_duplicates"]) == {
        NEAR_COPY,
        EMPTY_TEXT,
    }
    assert len(doc_ids["near_duplicates"]) == len(set(doc_ids["near_duplicates"]))

    expected = texts | {QUOTING: "own words"}
    for row in stage_outputs["near_duplicates"]:
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            row.text and len(row.text),
        )
    deduped_word_count, mixed_word_count = (
        sum(len((row.text or "").split()) for row in stage_outputs[name])
        for name in ("near_duplicates", "source_mix")
    )
    assert mixed_word_count == pytest.approx(1.5 * deduped_word_count, rel=0.01)

    assert sorted(doc_ids["byte_bpe"], key=str) == sorted(
        doc_ids["source_mix"], key=str
    )
    for row in stage_outputs["byte_bpe"]:
        text = expected[row.doc_id] or ""
        assert row.ids == encode_whole(text)
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_pipeline_handles_empty_input_and_cli_reports_zero_rows(
    spark, tmp_path, capsys
):
    input_dir = write_tables(spark, tmp_path, [], [])
    output_dir = str(tmp_path / "output")
    assert not collect_multiset(corpus_pipeline.run(spark, input_dir, output_dir))
    corpus_pipeline.main([input_dir, output_dir])
    reported_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert reported_counts == [[name, "0"] for name, _ in corpus_pipeline.STAGES]
