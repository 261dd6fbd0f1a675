WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
)
SELECT status_en, status_ar, count(*) AS n_regulations, count(*) / (SELECT count(*) FROM laws) AS share
FROM laws LEFT JOIN current_versions USING (law_id) LEFT JOIN law_statuses USING (status_id)
GROUP BY 1, 2
