SELECT raw_object_key, row_number() OVER (ORDER BY raw_object_key) AS processing_order,
    CASE WHEN regexp_matches(raw_object_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/')
        THEN try_cast(split_part(raw_object_key, '/', 1) AS DATE) END AS collection_date,
    CAST(CAST(make_timestamp(epoch_us(stored_at)) + INTERVAL 3 HOUR AS DATE) - collection_date AS INTEGER) AS days_late
FROM bronze_objects
WHERE ends_with(raw_object_key, '/raw.txt') AND raw_object_key NOT IN (SELECT raw_object_key FROM processed_objects)
