WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS place, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ) AS terms
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents WHERE doc_id IS NOT NULL
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), totals AS (
    SELECT count(*) AS n_documents, sum(len(terms)) AS n_terms FROM texts WHERE NOT is_item AND len(terms) > 0
), postings AS MATERIALIZED (
    SELECT place, id AS doc_id, n, term, count(*) AS tf
    FROM (SELECT place, id, len(terms) AS n, unnest(terms) AS term FROM texts WHERE NOT is_item)
    GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals
    GROUP BY term, n_documents
), asked AS (
    SELECT DISTINCT id AS item_id, unnest(terms) AS term FROM texts WHERE is_item
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term), totals
    GROUP BY item_id, place, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
