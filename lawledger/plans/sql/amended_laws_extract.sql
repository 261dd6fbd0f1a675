WITH chosen AS (
    SELECT law_id FROM laws WHERE law_id IN (
        SELECT v.law_id FROM law_versions v JOIN article_versions k USING (law_version_id)
        WHERE k.is_changed AND v.collected_at > DATE '2025-12-31'
    )
), versions AS (
    SELECT * FROM law_versions SEMI JOIN chosen USING (law_id)
), owners AS (
    SELECT * FROM chapters SEMI JOIN chosen USING (law_id)
), revisions AS (
    SELECT * FROM articles SEMI JOIN owners USING (chapter_id)
)
SELECT 'law_sources' AS table_name, count(*) AS row_count FROM law_sources
UNION ALL SELECT 'law_statuses', count(*) FROM law_statuses
UNION ALL SELECT 'laws', count(*) FROM chosen
UNION ALL SELECT 'law_versions', count(*) FROM versions
UNION ALL SELECT 'extraction_statuses', count(*) FROM extraction_statuses SEMI JOIN versions USING (law_version_id)
UNION ALL SELECT 'chapters', count(*) FROM owners
UNION ALL SELECT 'articles', count(*) FROM revisions
UNION ALL SELECT 'article_versions', count(*)
    FROM article_versions SEMI JOIN versions USING (law_version_id) SEMI JOIN revisions USING (article_id)
UNION ALL SELECT 'processed_objects', count(*) FROM processed_objects SEMI JOIN versions USING (raw_object_key)
