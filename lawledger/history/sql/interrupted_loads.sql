WITH counted AS (
    SELECT *, (SELECT count(*) FROM article_versions k WHERE k.law_version_id = v.law_version_id) AS n_links
    FROM law_versions v
), ordered AS (
    SELECT law_version_id, law_id, raw_object_key, n_links, lag(n_links) OVER life AS previous_links,
        lead(law_version_id) OVER life IS NULL AS is_current
    FROM counted WINDOW life AS (PARTITION BY law_id ORDER BY version_number, law_version_id)
)
SELECT *, raw_object_key IN (SELECT raw_object_key FROM bronze_objects WHERE raw_text IS NOT NULL) AS can_reload
FROM ordered WHERE raw_object_key NOT IN (SELECT raw_object_key FROM processed_objects)
