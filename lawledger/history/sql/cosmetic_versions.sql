WITH linked AS (
    SELECT law_version_id, list_sort(list(DISTINCT article_id)) AS article_ids FROM article_versions GROUP BY ALL
), judged AS (
    SELECT law_version_id, law_id, version_number,
        row_number() OVER life > 1
        AND article_ids IS NOT DISTINCT FROM lag(article_ids) OVER life
        AND status_id IS NOT DISTINCT FROM lag(status_id) OVER life
        AND effective_date IS NOT DISTINCT FROM lag(effective_date) OVER life AS is_cosmetic
    FROM law_versions LEFT JOIN linked USING (law_version_id)
    WINDOW life AS (PARTITION BY law_id ORDER BY version_number, law_version_id)
)
SELECT law_version_id, law_id, is_cosmetic,
    last_value(if(is_cosmetic, NULL, law_version_id) IGNORE NULLS) OVER so_far AS real_version_id,
    CAST(count(*) FILTER (NOT is_cosmetic) OVER so_far AS INTEGER) AS real_version_number
FROM judged
WINDOW so_far AS (PARTITION BY law_id ORDER BY version_number, law_version_id)
