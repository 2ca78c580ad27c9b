WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), numbered AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM texts
), counted AS MATERIALIZED (
    SELECT is_item, id, row_no, n, term, count(*) AS tf
    FROM (SELECT is_item, id, row_no, len(terms) AS n, unnest(terms) AS term FROM numbered)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf)::BIGINT AS n_terms FROM counted WHERE NOT is_item
), impacts AS (
    SELECT id AS doc_id, row_no, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * ((1000000000 * tf) // (1000 * tf + 20 * (100 - 50 + (50 * n * n_documents) // n_terms))) AS impact
    FROM counted, corpus
    WHERE NOT is_item
), scores AS (
    SELECT items.id AS item_id, items.row_no AS item_no, doc_id, sum(impact)::BIGINT AS score
    FROM counted AS items JOIN impacts USING (term)
    WHERE is_item
    GROUP BY item_id, item_no, doc_id, impacts.row_no
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
