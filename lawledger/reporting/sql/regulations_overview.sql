WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
), regulations AS (
    SELECT * FROM laws LEFT JOIN current_versions USING (law_id) LEFT JOIN law_statuses USING (status_id)
)
SELECT count(*) AS n_regulations, count(*) FILTER (status_en = 'Active') AS n_active,
    count(*) FILTER (effective_date IS NULL) AS n_undated,
    (SELECT count(*) FROM law_versions SEMI JOIN laws USING (law_id)) AS n_versions,
    (SELECT count(DISTINCT (law_version_id, article_id))
        FROM article_versions SEMI JOIN regulations USING (law_version_id)) AS n_current_articles,
    (SELECT count(*) FROM changes SEMI JOIN laws USING (law_id)) AS n_changes,
    (SELECT count(DISTINCT law_id) FROM changes SEMI JOIN laws USING (law_id)) AS n_changed_regulations,
    (SELECT max(collected_at) FROM law_versions SEMI JOIN laws USING (law_id)) AS last_collected
FROM regulations
