"""Compute exact token counts for documents of any length by aligning overlapping chunks.

A long document is split into overlapping chunks, which separate tasks encode with offsets. Tokens
near the ends of a chunk may be wrong, so adjacent chunks are merged at a *stable* boundary that both
have in their overlap. The tokenizer can never merge across such a boundary, so each side is
tokenised as it is in the full text (see :mod:`wardmart.llm.token_models`). If an overlap has no
stable boundary, the document is retried with wider overlaps.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    isnull,
    lead,
    map_keys,
    octet_length,
    sha2,
    try_element_at,
    when,
)

from wardmart.llm.batches import Rows, map_rows
from wardmart.llm.tables import repeat_rows, text_or_empty
from wardmart.llm.token_models import TokenModel
from wardmart.scratch import ScratchSpace

OVERLAP_GROWTH_FACTOR = 32

_MAX_BOUNDARY_CANDIDATES = 4
_DOCUMENT_COLUMNS = ["doc_id", "digest", "n_bytes"]
_DOCUMENT_SCHEMA = "doc_id long, digest string, n_bytes long"


def count_tokens(
    docs: DataFrame,
    model: TokenModel,
    scratch: ScratchSpace,
    chunk_size: int = 1 << 15,
    overlap: int = 128,
) -> DataFrame:
    """Return one row of ``doc_id``, ``n_bytes`` and ``n_tokens`` per input row.

    Duplicate rows and null ids are preserved, and a null text counts as empty. A text of up to
    ``chunk_size`` bytes is processed as one chunk without a shuffle. The counts do not depend on
    ``chunk_size`` or ``overlap``, the initial number of characters shared by adjacent chunks.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunk_size and overlap must be positive")
    texts = docs.select(
        "doc_id", octet_length(text_or_empty()).alias("n_bytes"), text_or_empty()
    )
    is_long = col("n_bytes") > chunk_size
    counts = map_rows(
        texts.filter(~is_long),
        lambda doc_id, n_bytes, text: [(doc_id, n_bytes, model.count(text))],
        "doc_id long, n_bytes long, n_tokens long",
    )
    pending = long_texts = texts.filter(is_long).withColumn("digest", sha2("text", 256))
    while True:
        chunks = _encode_chunks(pending, model, max(chunk_size, overlap), overlap)
        merged = scratch.pin(_merge_chunk_counts(chunks))
        counts = counts.union(
            repeat_rows(merged.filter("aligned"), "copies").select(counts.columns)
        )
        failed = merged.filter("NOT aligned")
        if failed.isEmpty():
            return counts
        pending = long_texts.join(failed, "digest", "left_semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    texts: DataFrame, model: TokenModel, step: int, overlap: int
) -> DataFrame:
    """Split texts into chunks and return each chunk's token count and overlap boundaries.

    ``head`` and ``tail`` map each boundary's offset to the number of chunk tokens before it.
    """

    def split_text(doc_id: int, digest: str, n_bytes: int, text: str) -> Rows:
        for start in range(0, max(len(text) - overlap, 1), step):
            yield doc_id, digest, n_bytes, start, text[start : start + step + overlap]

    def encode(
        doc_id: int, digest: str, n_bytes: int, start: int, text: str, copies: int
    ) -> Rows:
        token_starts = model.token_starts(text)

        def find_candidates(span: range) -> list[tuple[int, int]]:
            boundaries = islice(
                _find_stable_boundaries(model, text, token_starts, span),
                _MAX_BOUNDARY_CANDIDATES,
            )
            return [
                (start + position, tokens_before)
                for position, tokens_before in boundaries
            ]

        head = find_candidates(range(min(overlap, len(text))))
        tail = find_candidates(range(step, len(text)))
        yield doc_id, digest, n_bytes, copies, start, len(token_starts), head, tail

    chunks = map_rows(
        texts.select(*_DOCUMENT_COLUMNS, "text"),
        split_text,
        f"{_DOCUMENT_SCHEMA}, start long, text string",
    )
    return map_rows(
        chunks.groupBy(*chunks.columns).count(),
        encode,
        f"{_DOCUMENT_SCHEMA}, copies long, start long, tokens long,"
        " head map<long, long>, tail map<long, long>",
    )


def _find_stable_boundaries(
    model: TokenModel, text: str, token_starts: list[int], span: range
) -> Iterator[tuple[int, int]]:
    """Yield the position and preceding token count of each stable boundary inside ``span``."""
    for position in span[1:]:
        tokens_before = bisect_left(token_starts, position)
        is_token_start = token_starts[tokens_before : tokens_before + 1] == [position]
        if is_token_start and model.is_stable(text[position - 1], text[position]):
            yield position, tokens_before


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting the overlaps.

    Each chunk contributes its tokens up to the shared boundary, minus the next chunk's tokens
    before that boundary.
    """
    next_head = lead("head").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("start")
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = when(isnull("next_head"), col("tokens")).otherwise(
        try_element_at("tail", boundary) - try_element_at("next_head", boundary)
    )
    return (
        chunks.withColumn("next_head", next_head)
        .groupBy(*_DOCUMENT_COLUMNS, "copies")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            every(net_tokens.isNotNull()).alias("aligned"),
        )
    )
