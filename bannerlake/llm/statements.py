"""Reference DuckDB SQL for independently validating corpus query results. Not designed to scale."""

NEAREST_EMBEDDINGS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit:
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * digit + 1, 5))::INTEGER + 1, 1)
    ), '') AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""
