WITH attempts AS (
    SELECT *, CAST(make_timestamp(epoch_us(fetched_at)) + INTERVAL 3 HOUR AS DATE) AS collection_date,
        coalesce(http_status < 400, false) AND html IS NOT NULL AS is_good
    FROM law_pages
), judged AS (
    SELECT *, bool_or(is_good) OVER (PARTITION BY collection_date, url) AS is_recovered FROM attempts
)
SELECT collection_date, http_status, fetch_error, count(DISTINCT fetch_id) AS n_fetches, count(DISTINCT url) AS n_urls,
    count(DISTINCT url) FILTER (is_recovered) AS n_recovered
FROM judged WHERE NOT is_good
GROUP BY 1, 2, 3
