"""DuckDB reference queries that tests compare with the corpus reports expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE = r"\x20\x09-\x0D"
_DOCS = "(SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents)"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


CORE_LICENSE_PHRASES_SQL = rf"""
WITH phrases(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
           (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
), docs AS (
    SELECT *, regexp_extract_all({_lower("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {_DOCS}
), found AS (
    SELECT row_no, place - 1 AS start, label
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    JOIN phrases ON word = phrase[1]
    JOIN docs USING (row_no)
    WHERE words[place : place + len(phrase) - 1] = phrase
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN found USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT *, {_lower(f"regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')")} AS key
    FROM (
        SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM {_DOCS})
    )
), common AS (
    SELECT key, true AS goes FROM lines WHERE key != ''
    GROUP BY key HAVING count(DISTINCT row_no) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
"""

EXACT_DEDUP_SQL = f"""
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(text, '[{_WHITESPACE}]', '', 'g') AS content FROM {_DOCS})
WINDOW best_first AS (PARTITION BY content ORDER BY length(text) DESC, doc_id NULLS LAST)
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_no, doc_id,
           list_distinct([
               array_to_string(words[start : start + 3], ' ')
               FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
           ]) AS shingles
    FROM (SELECT *, regexp_extract_all({_lower("text")}, '[^{_WHITESPACE}]+') AS words FROM {_DOCS})
), members AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS next_no
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(row_no, from_id) AS (
    SELECT row_no, doc_id FROM docs
    UNION
    SELECT next_no, from_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles, min(from_id) AS component_id
FROM docs JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
"""

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([1 FOR value IN embedding IF isfinite(value)]) = len(embedding)
      AND len([1 FOR value IN embedding IF value != 0]) > 0
), pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_distance(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM pairs QUALIFY rank <= 10
"""
