WITH revisions AS (
    SELECT article_id, law_id FROM articles LEFT JOIN chapters USING (chapter_id)
), owned AS (
    SELECT 'law_versions' AS table_name, law_id FROM law_versions
    UNION ALL
    SELECT 'extraction_statuses', law_id FROM extraction_statuses LEFT JOIN law_versions USING (law_version_id)
    UNION ALL
    SELECT 'chapters', law_id FROM chapters
    UNION ALL
    SELECT 'articles', law_id FROM revisions
    UNION ALL
    SELECT 'article_versions', law_id FROM article_versions LEFT JOIN revisions USING (article_id)
)
SELECT table_name, coalesce((law_id % 13 + 13) % 13, 0)::INT AS law_bucket, count(*) AS row_count
FROM owned
GROUP BY ALL
