WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), changes AS (
    SELECT DISTINCT v.law_id, k.article_id, v.law_version_id, v.version_number, v.effective_date, v.collected_at
    FROM article_versions k JOIN law_versions v ON v.law_version_id = k.law_version_id
    WHERE k.is_changed
), dates AS (
    SELECT issue_date AS day, collected_at FROM laws UNION ALL SELECT effective_date, collected_at FROM law_versions
), early_versions AS (
    SELECT * FROM law_versions WHERE collected_at <= DATE '2026-03-31'
), early_current AS (
    SELECT * FROM early_versions LEFT JOIN law_statuses USING (status_id)
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), regulations AS (
    SELECT l.collected_at <= DATE '2026-03-31' AS is_early,
        (o.version_number, o.effective_date, o.status_en, o.status_ar)
            IS DISTINCT FROM (n.version_number, n.effective_date, s.status_en, s.status_ar) AS differs
    FROM laws l
    LEFT JOIN early_current o ON o.law_id = l.law_id
    LEFT JOIN current_versions n ON n.law_id = l.law_id
    LEFT JOIN law_statuses s ON s.status_id = n.status_id
), revisions AS (
    SELECT article_id IN (SELECT article_id FROM article_versions JOIN early_versions USING (law_version_id)) AS is_early
    FROM articles JOIN chapters USING (chapter_id)
), counts (table_name, rows_before, rows_updated, rows_after) AS (
    SELECT 'dim_regulations', count(*) FILTER (is_early), count(*) FILTER (is_early AND differs), count(*)
    FROM regulations
    UNION ALL SELECT 'dim_articles', count(*) FILTER (is_early), 0, count(*) FROM revisions
    UNION ALL SELECT 'dim_date',
        (SELECT coalesce(max(day) - min(day) + 1, 0) FROM dates WHERE collected_at <= DATE '2026-03-31'), 0,
        (SELECT coalesce(max(day) - min(day) + 1, 0) FROM dates)
    UNION ALL SELECT 'dim_change_type', 3, 0, 3
    UNION ALL SELECT 'fact_article_changes', count(*) FILTER (collected_at <= DATE '2026-03-31'), 0, count(*)
    FROM changes
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_inserted, rows_updated, rows_after FROM counts
