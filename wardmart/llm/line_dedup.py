"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Candidate document pairs are generated from shared line hashes. For a rare line, each document that
contains it is paired with every earlier one. That would produce too many pairs for a frequent line,
so each document is paired only with the first, which retains its copy. A line too short to be
removed on its own is also hashed with its neighbours, since its first occurrence may be in a
different context. Every block that appears in an earlier document therefore yields a pair with such
a document. Each pair is aligned with patience diff. A short line with a high document frequency is
not a chance match, so it counts as a block by itself.

Lines are split on line feeds and trimmed of spaces, tabs and carriage returns for comparison.
A document is earlier if its ``doc_id`` is lower. Only hashes are shuffled to find the blocks.
"""

from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmart.llm.batches import Rows, map_groups
from wardmart.llm.patience import Match, align
from wardmart.llm.tables import pack_columns
from wardmart.scratch import ScratchSpace

# Documents are aligned in sections, so the cost per pair is independent of document length.
SECTION_LINES = 256


def dedup_lines(
    docs: DataFrame,
    scratch: ScratchSpace,
    min_block_chars: int = 20,
    max_rare_count: int = 8,
    drop_emptied: bool = False,
    min_doc_freq: int = 20,
) -> DataFrame:
    """Remove the blocks found by :func:`find_duplicate_blocks` from ``text``, keeping all columns.

    A line of at least ``min_block_chars`` that appears in an earlier document is always removed. A
    shorter one is removed as part of a block that long, or if it is non-blank and appears in at
    least ``min_doc_freq`` documents. The first document with a line keeps every occurrence of it.
    Rows with a null text or id are unchanged, and duplicate rows get the same edits. A document
    reduced to whitespace is kept unless ``drop_emptied`` is set.
    """
    deletions = (
        find_duplicate_blocks(
            docs, scratch, min_block_chars, max_rare_count, min_doc_freq
        )
        .select("doc_id", "text_hash", explode(sequence("first_line", "last_line")))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("col").alias("deleted"))
    )
    text = col("row.text")
    lines = col("lines")
    is_unchanged = isnull("deleted")
    join_cond = [col("row.doc_id") == col("doc_id"), xxhash64(text) == col("text_hash")]
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "deleted")
    deduped_text = array_join(
        transform(retained_indices, lambda index: lines[index]), "\n"
    )
    deduped = (
        pack_columns(docs)
        .join(scratch.pin(deletions), join_cond, "left")
        .withColumn("lines", when(~is_unchanged, split(text, "\n")))
        .withColumn("text", when(is_unchanged, text).otherwise(deduped_text))
    )
    if drop_emptied:
        deduped = deduped.filter(is_unchanged | col("text").rlike(r"\S"))
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_duplicate_blocks(
    docs: DataFrame,
    scratch: ScratchSpace,
    min_block_chars: int = 20,
    max_rare_count: int = 8,
    min_doc_freq: int = 20,
) -> DataFrame:
    """Find aligned runs of lines, of at least ``min_block_chars``, shared with earlier documents.

    Returns ``doc_id``, ``text_hash`` (to distinguish texts with the same id), the zero-based
    ``first_line`` and ``last_line``, ``source_doc_id`` and ``source_first_line``. Blocks from
    different sources can overlap. A line is rare if it occurs at most ``max_rare_count`` times. A
    non-blank line shorter than ``min_block_chars`` is also a block by itself if it occurs under at
    least ``min_doc_freq`` distinct ids.
    """

    def extract_blocks(pair: tuple, sections: Rows) -> Rows:
        doc_id, text_hash, source_doc_id, _ = pair
        for first_line, last_line, source_first_line, n_chars in _find_aligned_runs(
            sections
        ):
            if n_chars >= min_block_chars:
                yield doc_id, text_hash, first_line, last_line, source_doc_id, source_first_line

    shared = scratch.pin(_find_shared_lines(docs, scratch))
    packed_lines = flatten(sort_array(collect_set(array("number", "hash", "chars"))))
    sections = scratch.pin(shared.groupBy("section").agg(packed_lines.alias("lines")))
    candidate_pairs = (
        _pairs_by_line(shared, max_rare_count)
        .union(_pairs_by_short_block(sections, min_block_chars, scratch))
        .filter("source.doc_id < section.doc_id")
        .distinct()
        .join(sections.toDF("source", "source_lines"), "source")
        .join(sections, "section")
        .select(
            "section.doc_id",
            "section.text_hash",
            col("source.doc_id").alias("source_doc_id"),
            col("source.text_hash").alias("source_hash"),
            "lines",
            "source_lines",
        )
    )
    aligned = map_groups(
        candidate_pairs,
        ["doc_id", "text_hash", "source_doc_id", "source_hash"],
        extract_blocks,
        "doc_id long, text_hash long, first_line int, last_line int,"
        " source_doc_id long, source_first_line int",
    )
    return aligned.unionByName(
        _find_frequent_lines(shared, min_block_chars, min_doc_freq, scratch)
    )


def _find_shared_lines(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return all occurrences of lines found in multiple documents. Only these can be aligned."""
    trimmed_line = btrim("line", lit(" \t\r"))
    section_index = floor(col("number") / SECTION_LINES).alias("part")
    lines = scratch.pin(
        docs.filter(isnotnull("doc_id"))
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("number", "line"),
        )
        .select(
            struct("doc_id", "text_hash", section_index).alias("section"),
            "number",
            xxhash64(trimmed_line).alias("hash"),
            F.length(trimmed_line).alias("chars"),
        )
    )
    line_stats = (
        lines.groupBy("hash", "chars")
        .agg(
            count("*").alias("occurrences"),
            F.min("section").alias("first"),
            F.max("section.doc_id").alias("last_id"),
        )
        .filter("last_id > first.doc_id")
    )
    return lines.join(scratch.pin(line_stats.drop("last_id")), ["hash", "chars"])


def _find_frequent_lines(
    shared_lines: DataFrame, min_chars: int, min_doc_freq: int, scratch: ScratchSpace
) -> DataFrame:
    """Return frequent short lines as one-line blocks, with their first occurrence as the source."""
    short_lines = shared_lines.filter(
        col("chars").between(1, min_chars - 1) & (col("occurrences") >= min_doc_freq)
    ).select("hash", "chars", "section.doc_id", "section.text_hash", "number")
    sources = scratch.pin(
        short_lines.groupBy("hash", "chars", "doc_id")
        .agg(F.min("number").alias("number"))
        .groupBy("hash", "chars")
        .agg(
            count("*").alias("holders"),
            F.min(struct("doc_id", "number")).alias("source"),
        )
        .filter(col("holders") >= min_doc_freq)
    )
    return (
        short_lines.join(sources, ["hash", "chars"])
        .filter("source.doc_id < doc_id")
        .select(
            "doc_id",
            "text_hash",
            col("number").alias("first_line"),
            col("number").alias("last_line"),
            col("source.doc_id").alias("source_doc_id"),
            col("source.number").alias("source_first_line"),
        )
        .distinct()
    )


def _pairs_by_line(shared_lines: DataFrame, max_rare_count: int) -> DataFrame:
    non_blank_lines = shared_lines.filter("chars > 0")
    is_rare = col("occurrences") <= max_rare_count
    rare_lines = non_blank_lines.filter(is_rare).select("hash", "section")
    return (
        rare_lines.join(rare_lines.toDF("hash", "source"), "hash")
        .select("section", "source")
        .union(non_blank_lines.filter(~is_rare).select("section", "first"))
    )


def _pairs_by_short_block(
    sections: DataFrame, min_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each block with its first occurrence, line by line, since it may span sections."""

    def build_block_keys(doc_key: tuple, doc_sections: Rows) -> Rows:
        lines = np.concatenate([lines for _, lines in sorted(doc_sections)])
        line_nums, hashes, lengths = lines.reshape(-1, 3).T.tolist()
        keyed_rows = set()
        for block in _shortest_blocks(line_nums, lengths, min_chars):
            # Unlike string hashes, integer hashes are deterministic across processes.
            block_hash = hash(tuple(hashes[block]))
            for offset, line_num in enumerate(line_nums[block]):
                keyed_rows.add(
                    (*doc_key, line_num // SECTION_LINES, hash((block_hash, offset)))
                )
        return keyed_rows

    section_keys = scratch.pin(
        map_groups(
            sections.select("section.*", "lines"),
            ["doc_id", "text_hash"],
            build_block_keys,
            "doc_id long, text_hash long, part long, key long",
        ).select(struct("doc_id", "text_hash", "part").alias("section"), "key")
    )
    first_sections = scratch.pin(
        section_keys.groupBy("key").agg(F.min("section").alias("source"))
    )
    return section_keys.join(first_sections, "key").select("section", "source")


def _shortest_blocks(
    line_nums: list[int], lengths: list[int], min_chars: int
) -> Iterator[slice]:
    """Yield minimal contiguous runs of ``min_chars``, up and down from each short non-blank line."""
    short_indices = [
        index for index, length in enumerate(lengths) if 0 < length < min_chars
    ]
    padded_line_nums = [*line_nums, None]
    for start, step in product(short_indices, (-1, 1)):
        end, total_chars = start, lengths[start]
        while (
            total_chars < min_chars
            and padded_line_nums[end + step] == line_nums[end] + step
        ):
            end += step
            total_chars += lengths[end]
        if total_chars >= min_chars:
            yield slice(min(start, end), max(start, end) + 1)


def _find_aligned_runs(sections: Rows) -> Iterator[tuple[int, int, int, int]]:
    """Yield (first line, last line, source line, chars) per run contiguous in both documents."""
    aligned = set()
    for lines, source_lines in sections:
        line_nums, hashes, lengths = lines.reshape(-1, 3).T.tolist()
        source_line_nums, source_hashes, _ = source_lines.reshape(-1, 3).T.tolist()
        for i, j in _align_iteratively(hashes, source_hashes):
            aligned.add((source_line_nums[j] - line_nums[i], line_nums[i], lengths[i]))

    # Gaps and islands: the offset between documents and line_num - rank are constant within a run.
    keyed_lines = (
        ((offset, line_num - rank), line_num, length)
        for rank, (offset, line_num, length) in enumerate(sorted(aligned))
    )
    for (offset, _), run in groupby(keyed_lines, lambda line: line[0]):
        _, line_nums, lengths = zip(*run)
        yield line_nums[0], line_nums[-1], line_nums[0] + offset, sum(lengths)


def _align_iteratively(hashes: list[int], source_hashes: list[int]) -> Iterator[Match]:
    """Realign unmatched lines, as one order-preserving pass misses moved and repeated blocks."""
    unmatched = list(range(len(hashes)))
    while matches := dict(
        align([hashes[position] for position in unmatched], source_hashes)
    ):
        yield from (
            (unmatched[index], source_index) for index, source_index in matches.items()
        )
        unmatched = [
            position for index, position in enumerate(unmatched) if index not in matches
        ]
