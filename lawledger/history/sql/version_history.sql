WITH counts AS (
    SELECT law_version_id, count(DISTINCT article_id) AS n_articles,
        count(DISTINCT article_id) FILTER (is_changed) AS n_changed
    FROM article_versions GROUP BY ALL
)
SELECT law_version_id, law_id, version_number, collected_at, effective_date, status_en,
    lag(law_version_id) OVER life AS previous_version_id,
    CAST(collected_at - lag(collected_at) OVER life AS INTEGER) AS days_since_previous,
    coalesce(n_articles, 0) AS n_articles, coalesce(n_changed, 0) AS n_changed,
    lead(law_version_id) OVER life IS NULL AS is_current
FROM law_versions LEFT JOIN law_statuses USING (status_id) LEFT JOIN counts USING (law_version_id)
WINDOW life AS (PARTITION BY law_id ORDER BY version_number, law_version_id)
