WITH changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
), dated AS (
    SELECT *, CAST(year(effective_date) AS INTEGER) AS y, CAST(month(effective_date) AS INTEGER) AS m FROM changes
), levels (level, year, month, n_changes, n_versions, n_regulations) AS (
    SELECT 'month', y, m, count(*), count(DISTINCT law_version_id), count(DISTINCT law_id)
    FROM dated WHERE y IS NOT NULL GROUP BY y, m
    UNION ALL
    SELECT if(y IS NULL, 'undated', 'year'), y, NULL, count(*), count(DISTINCT law_version_id), count(DISTINCT law_id)
    FROM dated GROUP BY y
    UNION ALL
    SELECT 'total', NULL, NULL, count(*), count(DISTINCT law_version_id), count(DISTINCT law_id) FROM dated
)
SELECT * FROM levels
