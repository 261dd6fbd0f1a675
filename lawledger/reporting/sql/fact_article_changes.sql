WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
)
SELECT law_id AS regulation_id, article_id, law_version_id,
    CAST(strftime(effective_date, '%Y%m%d') AS INTEGER) AS date_key, 2 AS change_type_key
FROM changes
