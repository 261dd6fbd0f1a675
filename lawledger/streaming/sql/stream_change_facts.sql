WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
)
SELECT law_id AS regulation_id, count(*) AS n_changes, count(DISTINCT law_version_id) AS n_versions,
    count(*) FILTER (effective_date IS NULL) AS n_undated, max(collected_at) AS last_changed
FROM changes GROUP BY 1
