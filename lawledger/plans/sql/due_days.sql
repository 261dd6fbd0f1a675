-- A plain folder of tables has no record of finished days, so every day with a listing is due.
WITH fetches AS (
    SELECT fetched_at, listing_id AS fetch_id, true AS is_listing FROM listing_pages
    UNION
    SELECT fetched_at, fetch_id, false FROM law_pages
)
SELECT CAST(make_timestamp(epoch_us(fetched_at)) + INTERVAL 3 HOUR AS DATE) AS collection_date,
    count(*) AS n_fetches, count(*) AS n_unseen, 'not_finished' AS reason
FROM fetches
GROUP BY collection_date
HAVING bool_or(is_listing)
