WITH pages AS (
    SELECT raw_object_key, regexp_replace(
        regexp_replace(coalesce(raw_text, ''), '[ \t]*(\r\n|\r|\n)', chr(10), 'g'),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ) AS tidy
    FROM bronze_objects WHERE ends_with(raw_object_key, '/raw.txt')
)
SELECT raw_object_key, sha256(tidy) AS page_hash, CAST(length(tidy) AS INTEGER) AS n_chars,
    min(raw_object_key) OVER (PARTITION BY sha256(tidy)) AS first_key
FROM pages
