WITH keyed (table_name, row_id, first_id, n_rows) AS (
    SELECT 'laws', law_id, min(law_id) OVER same, count(*) OVER same
    FROM laws WINDOW same AS (PARTITION BY source_id, title_ar, issue_date)
    UNION ALL
    SELECT 'law_versions', law_version_id, min(law_version_id) OVER same, count(*) OVER same
    FROM law_versions WINDOW same AS (PARTITION BY law_id, page_hash)
    UNION ALL
    SELECT 'extraction_statuses', extraction_id, min(extraction_id) OVER same, count(*) OVER same
    FROM extraction_statuses WINDOW same AS (PARTITION BY law_version_id, field_name)
    UNION ALL
    SELECT 'chapters', chapter_id, min(chapter_id) OVER same, count(*) OVER same
    FROM chapters WINDOW same AS (PARTITION BY law_id, title_ar)
    UNION ALL
    SELECT 'articles', article_id, min(article_id) OVER same, count(*) OVER same
    FROM articles WINDOW same AS (PARTITION BY chapter_id, title_ar, regexp_replace(
        regexp_replace(coalesce(content_ar, ''), '[ \t]*(\r\n|\r|\n)', chr(10), 'g'),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ))
    UNION ALL
    SELECT 'article_versions', article_version_id, min(article_version_id) OVER same, count(*) OVER same
    FROM article_versions WINDOW same AS (PARTITION BY article_id, law_version_id)
)
SELECT * FROM keyed WHERE row_id > first_id
