WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
)
SELECT row_number() OVER (
        ORDER BY l.title_ar, a.title_ar NULLS LAST, f.version_number, f.article_id, f.law_version_id
    ) AS position,
    l.title_ar AS regulation, a.title_ar AS article, f.version_number, 'Updated' AS change_type,
    CAST(strftime(f.effective_date, '%Y%m%d') AS INTEGER) AS date_key, f.article_id, f.law_version_id
FROM changes f
JOIN laws l ON l.law_id = f.law_id
JOIN articles a ON a.article_id = f.article_id
JOIN chapters c ON c.chapter_id = a.chapter_id
