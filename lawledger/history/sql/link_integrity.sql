SELECT k.article_version_id,
    CASE WHEN c.chapter_id IS NULL THEN 'missing_article' WHEN v.law_version_id IS NULL THEN 'missing_version'
        WHEN c.law_id <> v.law_id THEN 'law_mismatch' END AS violation,
    c.law_id AS article_law_id, v.law_id AS version_law_id
FROM article_versions k
LEFT JOIN articles a ON a.article_id = k.article_id
LEFT JOIN chapters c ON c.chapter_id = a.chapter_id
LEFT JOIN law_versions v ON v.law_version_id = k.law_version_id
WHERE violation IS NOT NULL
