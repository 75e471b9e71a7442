"""Reference queries for the parts of :mod:`tickloom.llm.queries` expressible in DuckDB SQL."""

EXACT_NEAREST_EMBEDDINGS = """
SELECT query.vec_id AS query_id, other.vec_id
FROM embeddings AS query JOIN embeddings AS other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY 20 >= row_number() OVER (
    PARTITION BY query.vec_id
    ORDER BY list_dot_product(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) DESC
)
"""

URLS_DECIDED_BY_RULES = """
WITH rules(verdict, domain, prefix) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM urls JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EXACT_MATCH_CONTAMINATION = """
SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""
