WITH asked AS (
    SELECT law_id, unnest([DATE '2025-12-31', DATE '2026-03-31', DATE '2026-06-30', DATE '2026-09-30']) AS as_of
    FROM laws
)
SELECT a.law_id, a.as_of, v.law_version_id, v.version_number, v.effective_date
FROM asked a
LEFT JOIN law_versions v ON v.law_id = a.law_id AND v.effective_date <= a.as_of AND v.collected_at <= a.as_of
QUALIFY row_number() OVER (
    PARTITION BY a.law_id, a.as_of ORDER BY v.effective_date DESC, v.version_number DESC, v.law_version_id DESC
) = 1
