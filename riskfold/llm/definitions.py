"""Reference DuckDB queries for the corpus jobs expressible in SQL, written for readability rather than scale."""

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') END AS text,
       count(line)::INTEGER AS n_lines, (count(*) FILTER (removed))::INTEGER AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

PAGE_ARCHIVING_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM payloads
"""
