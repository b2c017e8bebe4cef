"""Brute-force DuckDB reference queries for :mod:`rowlog.llm.jobs`, intended for small tables."""

ARCHIVE_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + (('0x' || substr(digest, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) % 32
               ] FOR n IN range(32)
           ], '') AS payload_digest,
           if(page_id = response, 'response', 'revisit') AS record_type,
           nullif(response, page_id) AS refers_to
    FROM payloads
"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next
        FROM words
    ), shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle
        FROM placed WHERE next IS NOT NULL OR n_words = 1
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), intersections AS (
        SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one_id, other_id FROM intersections
        JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
        WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT doc_id, other_id FROM reached JOIN links ON target = one_id
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT query.vec_id AS query_id, candidate.vec_id,
               list_dot_product(query.vector, candidate.vector)::BIGINT AS score
        FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id
        WHERE query.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5
"""

BOILERPLATE_REMOVAL = """
    WITH split AS (
        SELECT *, string_split(nullif(text, ''), chr(10)) AS lines FROM documents
    ), numbered AS (
        SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
        FROM split
    ), stripped AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS core FROM numbered
    ), spread AS (
        SELECT core, core != '' AND count(DISTINCT [source]) >= 5 AS goes
        FROM stripped GROUP BY core
    ), cleaned AS (
        SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
               coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS rest
        FROM stripped JOIN spread USING (core) GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed,
           coalesce(rest, text) AS text
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""
