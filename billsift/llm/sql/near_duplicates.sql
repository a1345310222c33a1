WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        list_distinct([
            array_to_string(words[i:i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
        ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    )
),
members AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS linked
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT linked, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
