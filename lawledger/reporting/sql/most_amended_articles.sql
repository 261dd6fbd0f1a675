WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
), counts AS (
    SELECT f.law_id, c.title_ar AS chapter_title, a.title_ar AS article_title,
        count(DISTINCT f.law_version_id) AS n_changes, max(f.collected_at) AS last_changed
    FROM changes f JOIN articles a ON a.article_id = f.article_id JOIN chapters c ON c.chapter_id = a.chapter_id
    GROUP BY 1, 2, 3
)
SELECT law_id,
    CAST(row_number() OVER (
        PARTITION BY law_id ORDER BY n_changes DESC, last_changed DESC, chapter_title, article_title NULLS LAST
    ) AS INTEGER) AS rank,
    chapter_title, article_title, n_changes, last_changed
FROM counts QUALIFY rank <= 3
