WITH current AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), facts AS (
    SELECT DISTINCT law_id, article_id, law_version_id, effective_date
    FROM article_versions link JOIN law_versions USING (law_version_id) WHERE link.is_changed
), revisions AS (
    SELECT article_id, law_id FROM articles JOIN chapters USING (chapter_id)
)
SELECT 'total' AS data_set, 'all' AS item, count(*) AS n FROM laws
UNION ALL SELECT 'status', status_en, count(*)
FROM laws LEFT JOIN current USING (law_id) LEFT JOIN law_statuses USING (status_id) GROUP BY 2
UNION ALL SELECT 'publication', strftime(publication_date, '%Y-%m'), count(*) FROM laws GROUP BY 2
UNION ALL SELECT 'articles', law_id::VARCHAR, count(article_id) FROM laws LEFT JOIN revisions USING (law_id) GROUP BY 2
UNION ALL SELECT 'changes', strftime(effective_date, '%Y-%m'), count(*) FROM facts GROUP BY 2
UNION ALL SELECT 'register', strftime(issue_date, '%Y-%m'), count(*) FROM laws GROUP BY 2
UNION ALL SELECT 'change_listing', law_id::VARCHAR, count(*)
FROM facts SEMI JOIN laws USING (law_id) SEMI JOIN revisions USING (article_id) GROUP BY 2
