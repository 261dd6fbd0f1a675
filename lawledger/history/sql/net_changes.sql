WITH known AS (
    SELECT law_id, age, law_version_id
    FROM law_versions
    JOIN (VALUES ('old', DATE '2025-12-31'), ('new', DATE '2026-09-30')) days(age, day) ON collected_at <= day
    QUALIFY row_number() OVER (PARTITION BY law_id, age ORDER BY version_number DESC, law_version_id DESC) = 1
), placed AS (
    SELECT v.law_id, v.age, a.article_id, a.content_ar, k.content_hash,
        c.title_ar AS chapter_title, a.title_ar AS article_title
    FROM known v
    JOIN article_versions k ON k.law_version_id = v.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
    QUALIFY row_number() OVER (
        PARTITION BY v.law_id, v.age, c.title_ar, a.title_ar ORDER BY k.article_version_id DESC
    ) = 1
)
SELECT earlier.law_id, coalesce(n.chapter_title, o.chapter_title) AS chapter_title,
    coalesce(n.article_title, o.article_title) AS article_title,
    CASE WHEN o.age IS NULL THEN 'Added' WHEN n.age IS NULL THEN 'Deleted' ELSE 'Updated' END AS change_type,
    earlier.law_version_id AS old_version_id, later.law_version_id AS new_version_id,
    o.article_id AS old_article_id, n.article_id AS new_article_id,
    o.content_ar AS old_wording, n.content_ar AS new_wording
FROM (SELECT * FROM placed WHERE age = 'old') o
FULL JOIN (SELECT * FROM placed WHERE age = 'new') n ON n.law_id = o.law_id AND n.chapter_title = o.chapter_title
    AND n.article_title IS NOT DISTINCT FROM o.article_title
JOIN known earlier ON earlier.law_id = coalesce(n.law_id, o.law_id) AND earlier.age = 'old'
JOIN known later ON later.law_id = earlier.law_id AND later.age = 'new'
WHERE n.content_hash IS DISTINCT FROM o.content_hash
