WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY law_id ORDER BY version_number, law_version_id) AS step
    FROM law_versions
), placed AS (
    SELECT v.law_id, v.step, v.law_version_id, k.article_version_id, k.article_id, k.content_hash,
        c.title_ar AS chapter_title, a.title_ar AS article_title
    FROM article_versions k
    JOIN ordered v ON v.law_version_id = k.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
    QUALIFY row_number() OVER (
        PARTITION BY v.law_version_id, c.title_ar, a.title_ar ORDER BY k.article_version_id DESC
    ) = 1
)
SELECT v.law_version_id, coalesce(n.article_id, o.article_id) AS article_id, v.law_id,
    CASE WHEN o.article_id IS NULL THEN 1 WHEN n.article_id IS NULL THEN 3 ELSE 2 END AS change_type_key,
    ['Added', 'Updated', 'Deleted'][change_type_key] AS change_type,
    coalesce(n.chapter_title, o.chapter_title) AS chapter_title,
    coalesce(n.article_title, o.article_title) AS article_title, o.article_id AS previous_article_id
FROM placed n
FULL JOIN placed o ON o.law_id = n.law_id AND o.step + 1 = n.step AND o.chapter_title = n.chapter_title
    AND o.article_title IS NOT DISTINCT FROM n.article_title
JOIN ordered v ON v.law_id = coalesce(n.law_id, o.law_id) AND v.step = coalesce(n.step, o.step + 1)
WHERE v.step > 1 AND n.content_hash IS DISTINCT FROM o.content_hash
