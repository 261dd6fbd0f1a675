WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
)
SELECT law_id AS regulation_id, row_number() OVER (ORDER BY issue_date DESC, title_ar, law_id) AS position,
    title_ar, name_en AS source_name, issue_date, publication_date, effective_date, status_en,
    version_number AS current_version,
    (SELECT max(f.collected_at) FROM changes f WHERE f.law_id = laws.law_id) AS last_changed
FROM laws
LEFT JOIN current_versions USING (law_id)
LEFT JOIN law_statuses USING (status_id)
LEFT JOIN law_sources USING (source_id)
