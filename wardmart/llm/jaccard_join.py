"""Self-join documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. Chosen Path search then groups the
sets into candidates, and each group's links are verified and counted on the full sets. There are
no false positives, and :class:`PathSearchConfig` bounds the false-negative rate.

Text is lowercased and split on whitespace. A text shorter than one shingle becomes a single
shingle, and all texts without words, including nulls, are treated as duplicates of each other.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    row_number,
    zeroifnull,
)

from wardmart.llm.batches import Rows, map_batches
from wardmart.llm.chosen_path import PathSearchConfig, find_candidates
from wardmart.llm.link_counts import count_links
from wardmart.llm.shingles import minhash_signature, set_digest, shingle_sets
from wardmart.llm.tables import broadcast_if_small, pack_columns, text_or_empty
from wardmart.operators.components import connected_components
from wardmart.scratch import ScratchSpace


def cluster_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int = 5,
    search: PathSearchConfig = PathSearchConfig(),
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``n_links`` and ``copy_of``.

    ``n_links`` counts the other documents that meet the similarity threshold. ``class_id`` is the
    lowest id in the connected component, and ``copy_of`` the lowest id with an identical shingle
    set. Rows with a null id are ignored. Rows sharing an id count as one document; if their sets
    differ, the one with the lowest digest is used.
    """
    return _assign_clusters(docs, scratch, shingle_words, search, block_weight).drop(
        "rows"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int = 5,
    search: PathSearchConfig = PathSearchConfig(),
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. All null-id rows are kept.
    """
    clusters = _assign_clusters(docs, scratch, shingle_words, search, block_weight)
    duplicates = clusters.filter("doc_id != class_id OR rows > 1").select(
        "doc_id", "class_id"
    )
    duplicates = scratch.pin(duplicates)
    rows = pack_columns(docs)
    join_condition = col("row.doc_id") == col("doc_id")
    deduplicated = rows.join(
        broadcast_if_small(duplicates), join_condition, "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id")
    if not repeated_ids.isEmpty():
        rank = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
        ranked = rows.join(repeated_ids, join_condition).withColumn("rank", rank)
        deduplicated = deduplicated.union(ranked.filter("rank = 1").select("row"))
    return deduplicated.select("row.*")


def _assign_clusters(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int,
    search: PathSearchConfig,
    block_weight: int,
) -> DataFrame:
    texts = docs.filter(isnotnull("doc_id")).select("doc_id", text_or_empty())
    all_sketches = scratch.pin(_compute_sketches(texts, shingle_words))
    documents, canonical = _deduplicate_exact(all_sketches, scratch)

    sketches = canonical.join(all_sketches, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    candidates = find_candidates(
        scratch.pin(sketches.select("doc_id", "sketch")), search, scratch
    )
    groups = connected_components(candidates.edges.toDF("a", "b"), scratch)
    members = scratch.pin(
        groups.toDF("doc_id", "group", "group_size").join(canonical, "doc_id")
    )
    sets = scratch.pin(
        _recompute_shingle_sets(
            texts.join(broadcast_if_small(members), "doc_id"), shingle_words
        )
    )
    verified = scratch.pin(
        count_links(sets, candidates.cells, search.threshold, scratch, block_weight)
    )

    clusters = connected_components(
        verified.select("reaches", "doc_id").toDF("a", "b"), scratch
    )
    link_counts = verified.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_docs = scratch.pin(link_counts.join(clusters, "node"))
    return documents.join(linked_docs, col("copy_of") == col("node"), "left").select(
        "doc_id",
        coalesce("component", "copy_of").alias("class_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        "copy_of",
        "rows",
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Rows:
        sets = shingle_sets(batch["text"], shingle_words)
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), sets):
            yield doc_id, set_digest(shingles), minhash_signature(shingles)

    return map_batches(
        texts, sketch_batch, "doc_id long, digest binary, sketch array<short>"
    )


def _deduplicate_exact(
    sketches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their canonical id (``copy_of``), and the canonical documents."""
    documents = scratch.pin(
        sketches.groupBy("doc_id").agg(
            F.min("digest").alias("digest"), count("*").alias("rows")
        )
    )
    canonical = scratch.pin(
        documents.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    return (
        documents.join(canonical.withColumnRenamed("doc_id", "copy_of"), "digest"),
        canonical,
    )


def _recompute_shingle_sets(members: DataFrame, shingle_words: int) -> DataFrame:
    """Recompute shingles for the candidates, which is cheaper than storing them for all documents."""
    passthrough_cols = ["group", "group_size", "doc_id", "copies"]

    def shingle_batch(batch: pa.RecordBatch) -> Rows:
        columns = (batch[name].to_pylist() for name in ("digest", *passthrough_cols))
        for shingles, digest, *values in zip(
            shingle_sets(batch["text"], shingle_words), *columns
        ):
            if set_digest(shingles) == digest:
                yield *values, shingles

    schema = ", ".join(
        [*(f"{name} long" for name in passthrough_cols), "shingles array<long>"]
    )
    return map_batches(members, shingle_batch, schema).dropDuplicates(["doc_id"])
