WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
), dates AS (
    SELECT issue_date AS day, collected_at FROM laws UNION ALL SELECT effective_date, collected_at FROM law_versions
)
SELECT 'dim_regulations' AS table_name, count(*) AS row_count FROM laws
UNION ALL SELECT 'dim_articles', count(*) FROM articles JOIN chapters USING (chapter_id)
UNION ALL SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0) FROM dates
UNION ALL SELECT 'dim_change_type', 3
UNION ALL SELECT 'fact_article_changes', count(*) FROM changes
