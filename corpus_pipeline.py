"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage accepts
empty input, nulls in any column and duplicate rows; see the underlying operator for how they are
handled. Intermediate tables are written to ``scratch`` or, if it is omitted, to a new directory
that is not cleaned up.

Usage: ``spark-submit corpus_pipeline.py <input directory> <output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from wardmart.llm.byte_bpe import encode_documents
from wardmart.llm.jaccard_join import drop_near_duplicates
from wardmart.llm.line_dedup import dedup_lines
from wardmart.llm.queries import (
    TOXICITY_THRESHOLD,
    load_byte_vocabulary,
    fit_toxicity_model,
    plan_weighted_mix,
)
from wardmart.llm.stages import run_stages
from wardmart.llm.toxicity import drop_toxic
from wardmart.scratch import ScratchSpace, new_temp_path
from wardmart.session import get_session


def remove_toxic_documents(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Remove line blocks that appear in earlier documents, and drop documents left empty.

    Documents whose text was already null or empty are kept. ``n_chars`` is recomputed.
    """
    deduped_df = dedup_lines(docs, scratch or ScratchSpace(spark), drop_emptied=True)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, scratch or ScratchSpace(spark))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Upsample or downsample each source to its target size. Copies keep the original id."""
    return plan_weighted_mix(docs, scratch or ScratchSpace(spark)).apply(docs)


def encode_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text) and the SHA-256 of the decoded text."""
    return encode_documents(docs, load_byte_vocabulary(), decode_again=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Output goes to the shared directory by default. If ``output_dir`` is given, it is written
    there instead and a rerun resumes from the completed stages.
    """
    *_, final_stage = run_stages(
        spark, STAGES, sf_dir, output_dir or new_temp_path(spark, "pipeline")
    )
    return final_stage.rows


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, printing each stage's row count and path as it completes."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where the stages are written; a rerun resumes there"
    )
    args = parser.parse_args(argv)
    for stage in run_stages(get_session(), STAGES, args.tables, args.output):
        print(stage.name, stage.rows.count(), stage.path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
