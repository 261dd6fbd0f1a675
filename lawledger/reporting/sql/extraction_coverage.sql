WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), diagnoses AS (
    SELECT * FROM extraction_statuses WHERE field_name = 'effective_date'
    QUALIFY row_number() OVER (PARTITION BY law_version_id ORDER BY extraction_id) = 1
)
SELECT coalesce(extraction_status, 'MISSING') AS extraction_status, reason, detected_rule, count(*) AS n_laws,
    count(effective_date) AS n_dated, count(*) / (SELECT count(*) FROM current_versions) AS share
FROM current_versions LEFT JOIN diagnoses USING (law_version_id)
GROUP BY 1, 2, 3
