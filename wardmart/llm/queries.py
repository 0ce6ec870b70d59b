"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``. Vocabulary files are
read from the given vocabulary directory, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from wardmart.llm.byte_bpe import ByteBpe, encode_documents
from wardmart.llm.fingerprints import build_lexicon, fingerprint_documents
from wardmart.llm.jaccard_join import cluster_near_duplicates
from wardmart.llm.licenses import scan_licenses
from wardmart.llm.line_dedup import dedup_lines
from wardmart.llm.mixing import MixPlan, plan_mix
from wardmart.llm.tables import read_table
from wardmart.llm.token_counts import count_tokens
from wardmart.llm.token_models import TokenModel, load_token_model
from wardmart.llm.top_k import quantise_vector, top_inner_products
from wardmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wardmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from wardmart.operators.numbering import number_rows
from wardmart.scratch import ScratchSpace

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = [5, 2, 1]
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the I-Match fingerprint of each document."""
    docs = read_table(spark, sf_dir, "documents")
    return fingerprint_documents(docs, build_lexicon(docs, ScratchSpace(spark)))


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_documents(docs, load_byte_vocabulary(), decode_again=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document and declared license, or one with nulls if it declares none."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id").join(scan_licenses(docs), "doc_id", "left")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = score_toxicity(
        read_table(spark, sf_dir, "documents"), fit_toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "at_word",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantised inner product for every 100th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise_vector(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, 10, ScratchSpace(spark)
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text after line deduplication and the number of characters removed."""
    docs = read_table(spark, sf_dir, "documents")
    docs_with_length = docs.select(
        "doc_id", "text", length("text").alias("chars_before")
    )
    chars_removed = zeroifnull(col("chars_before") - length("text")).cast("long")
    return dedup_lines(docs_with_length, ScratchSpace(spark)).select(
        "doc_id", "text", chars_removed.alias("chars_removed")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on word 5-grams."""
    return cluster_near_duplicates(
        read_table(spark, sf_dir, "documents"), ScratchSpace(spark)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_table(spark, sf_dir, "documents")
    counts = count_tokens(docs, load_piece_vocabulary(), ScratchSpace(spark))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    allocation = plan_weighted_mix(
        read_table(spark, sf_dir, "documents"), ScratchSpace(spark)
    ).allocation()
    n_words = (col("size") * col("copies")).alias("taken")
    return allocation.select(
        "doc_id", "size", "source_size", "target", n_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL rules or models trained on them."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages"), URL_RULES, ScratchSpace(spark)
    )
    return classified.drop("url")


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    with ScratchSpace(spark) as scratch:
        return fit_toxicity(
            read_table(spark, sf_dir, "documents"), train_labels, scratch
        )


def plan_weighted_mix(docs: DataFrame, scratch: ScratchSpace) -> MixPlan:
    """Plan a mix of 150% of the corpus, capped at two epochs per source.

    Weights are assigned round-robin in source name order.
    """
    sources = number_rows(
        docs.select("source").distinct(), "place", ["source"], scratch
    )
    weight = lit(SOURCE_WEIGHTS)[((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")]
    weights = sources.select("source", weight.alias("weight"))
    return plan_mix(docs, weights, scratch, budget_share=1.5, max_epochs=2)


def load_byte_vocabulary(vocab_dir: str | None = None) -> ByteBpe:
    """Load the byte-level vocabulary used to encode the corpus."""
    return ByteBpe.load(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    )


def load_piece_vocabulary(vocab_dir: str | None = None) -> TokenModel:
    """Load the vocabulary used to count tokens."""
    return load_token_model(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
