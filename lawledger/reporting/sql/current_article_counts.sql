WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), linked AS (
    SELECT v.law_id, count(DISTINCT a.article_id) AS n_articles, count(DISTINCT c.title_ar) AS n_chapters
    FROM current_versions v
    JOIN article_versions k ON k.law_version_id = v.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
    GROUP BY 1
), revisions AS (
    SELECT law_id, count(*) AS n_revisions FROM articles JOIN chapters USING (chapter_id) GROUP BY 1
)
SELECT law_id AS regulation_id, version_number AS current_version, coalesce(n_articles, 0) AS n_articles,
    coalesce(n_chapters, 0) AS n_chapters, coalesce(n_revisions, 0) AS n_revisions
FROM laws
LEFT JOIN current_versions USING (law_id) LEFT JOIN linked USING (law_id) LEFT JOIN revisions USING (law_id)
