WITH pages AS (
    SELECT split_part(raw_object_key, '/', 2) AS document_id,
        try_cast(split_part(raw_object_key, '/', 1) AS DATE) AS collection_date,
        sha256(regexp_replace(
            regexp_replace(coalesce(raw_text, ''), '[ \t]*(\r\n|\r|\n)', chr(10), 'g'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        )) AS page_hash
    FROM bronze_objects
    WHERE regexp_full_match(raw_object_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+/raw\.txt') AND collection_date IS NOT NULL
)
SELECT document_id, collection_date, lag(collection_date) OVER life AS previous_date, page_hash,
    if(collection_date > min(collection_date) OVER (PARTITION BY document_id, page_hash), 'reverted', 'changed')
        AS change_kind
FROM pages
WINDOW life AS (PARTITION BY document_id ORDER BY collection_date)
QUALIFY page_hash <> lag(page_hash) OVER life
