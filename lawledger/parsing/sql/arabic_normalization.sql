WITH pages AS (
    SELECT raw_object_key, coalesce(raw_text, '') AS whole,
        regexp_replace(whole, '[\x{610}-\x{61A}\x{64B}-\x{65F}\x{670}\x{6D6}-\x{6ED}]', '', 'g') AS bare
    FROM bronze_objects WHERE ends_with(raw_object_key, '/raw.txt')
)
SELECT raw_object_key, regexp_replace(bare, '[ \t]+', ' ', 'g') AS normalized_text,
    CAST(length(whole) - length(bare) AS INTEGER) AS n_marks
FROM pages
