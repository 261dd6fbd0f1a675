WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
)
SELECT law_id AS regulation_id, title_ar, title_en, issue_date, publication_date, issue_date_hijri,
    publication_date_hijri, version_number AS current_version, effective_date, status_en, status_ar
FROM laws LEFT JOIN current_versions USING (law_id) LEFT JOIN law_statuses USING (status_id)
