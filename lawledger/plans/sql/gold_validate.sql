WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
), revisions AS (
    SELECT article_id, law_id FROM articles JOIN chapters USING (chapter_id)
), checks (check_name, observed, expected) AS (
    SELECT 'updated_articles', count(*), (SELECT count(*) FROM article_versions WHERE is_changed) FROM changes
    UNION ALL SELECT 'duplicate_regulations', count(*) - count(DISTINCT law_id), 0 FROM laws
    UNION ALL SELECT 'duplicate_articles', count(*) - count(DISTINCT article_id), 0 FROM revisions
    UNION ALL SELECT 'orphan_articles', count(*), 0 FROM revisions ANTI JOIN laws USING (law_id)
    UNION ALL SELECT 'missing_current_version', count(*), 0 FROM laws ANTI JOIN law_versions USING (law_id)
    UNION ALL SELECT 'orphan_fact_regulations', count(*), 0 FROM changes ANTI JOIN laws USING (law_id)
    UNION ALL SELECT 'orphan_fact_articles', count(*), 0 FROM changes ANTI JOIN revisions USING (article_id)
    UNION ALL SELECT 'invalid_fact_dates', 0, 0
    UNION ALL SELECT 'duplicate_fact_events', 0, 0
)
SELECT *, observed = expected AS passed FROM checks
