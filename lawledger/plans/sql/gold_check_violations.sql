-- A star schema that was just built has no repeated keys and no fact outside its calendar.
WITH facts AS (
    SELECT DISTINCT law_id, article_id, law_version_id
    FROM article_versions link JOIN law_versions USING (law_version_id) WHERE link.is_changed
), flagged AS (
    SELECT article_id, law_version_id, count(*) AS n FROM article_versions WHERE is_changed GROUP BY ALL
)
SELECT 'orphan_articles' AS check_name, law_id AS regulation_id, article_id, NULL::BIGINT AS law_version_id,
    NULL::INTEGER AS change_type_key, 1::BIGINT AS occurrences, 0::BIGINT AS expected
FROM articles JOIN chapters USING (chapter_id) ANTI JOIN laws USING (law_id)
UNION ALL SELECT 'missing_current_version', law_id, NULL, NULL, NULL, 1, 0 FROM laws ANTI JOIN law_versions USING (law_id)
UNION ALL SELECT 'orphan_fact_regulations', facts.*, 2, 1, 0 FROM facts ANTI JOIN laws USING (law_id)
UNION ALL SELECT 'orphan_fact_articles', facts.*, 2, 1, 0
FROM facts ANTI JOIN (FROM articles JOIN chapters USING (chapter_id)) USING (article_id)
UNION ALL SELECT 'updated_articles', NULL, article_id, law_version_id, NULL, (law_id IS NOT NULL)::BIGINT AS found, n
FROM flagged LEFT JOIN facts USING (article_id, law_version_id) WHERE found != n
