WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), current_articles AS (
    SELECT DISTINCT v.law_id, v.effective_date, a.article_id, a.title_ar, a.content_ar
    FROM current_versions v
    JOIN laws l ON l.law_id = v.law_id
    JOIN article_versions k ON k.law_version_id = v.law_version_id
    JOIN articles a ON a.article_id = k.article_id
), titled AS (
    SELECT title_ar, law_id FROM laws
    QUALIFY row_number() OVER (PARTITION BY title_ar ORDER BY issue_date DESC, law_id) = 1
), mentions AS (
    SELECT law_id, unnest(regexp_extract_all(content_ar, '«([^«»]+)»', 1)) AS cited_title FROM current_articles
)
SELECT m.law_id, m.cited_title, t.law_id AS cited_law_id, count(*) AS n_mentions
FROM mentions m LEFT JOIN titled t ON t.title_ar = m.cited_title
GROUP BY 1, 2, 3
