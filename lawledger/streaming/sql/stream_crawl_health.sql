SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, count(*) AS n_fetches,
    count(*) FILTER (http_status IS NULL) AS n_no_response, count(*) FILTER (http_status >= 400) AS n_http_errors,
    (n_no_response + n_http_errors) / n_fetches AS failure_rate,
    CAST(coalesce(sum(strlen(html)), 0) AS BIGINT) AS html_bytes
FROM (SELECT DISTINCT * FROM law_pages)
GROUP BY 1
