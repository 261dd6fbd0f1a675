SELECT law_id, law_version_id, version_number, effective_date, status_en,
    count(*) OVER (PARTITION BY law_id) AS n_versions,
    max(collected_at) OVER (PARTITION BY law_id) > collected_at AS is_stale
FROM law_versions LEFT JOIN law_statuses USING (status_id)
QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
