WITH published AS (
    SELECT CAST(date_trunc('month', publication_date) AS DATE) AS month_start, law_id FROM laws
), calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM published
), counts AS (
    SELECT month_start, count(law_id) AS n_published FROM calendar LEFT JOIN published USING (month_start) GROUP BY 1
)
SELECT *, CAST(sum(n_published) OVER (ORDER BY month_start ROWS 11 PRECEDING) AS BIGINT) AS trailing_12_months,
    CAST(sum(n_published) OVER (ORDER BY month_start) AS BIGINT) AS running_total
FROM counts
