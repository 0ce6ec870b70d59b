"""DuckDB reference queries for the results of :mod:`wardmart.llm.queries` expressible in SQL."""

NEAREST_VECTORS = """
WITH vector AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.components, candidate.components)::BIGINT AS score
    FROM vector AS query JOIN vector AS candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 100 = 0)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10"""

# The water-filling level is the maximum over all prefixes of capped sources, by size / weight.
SOURCE_MIX_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [1, 5, 2][row_number() OVER (ORDER BY source NULLS LAST) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM weighted WINDOW so_far AS (ORDER BY source_size / weight, source))
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source"""
