WITH dates AS (
    SELECT issue_date AS day FROM laws UNION ALL SELECT effective_date FROM law_versions
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS full_date FROM dates
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
    CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
    rpad(monthname(full_date), 9, ' ') AS month_name, CAST(day(full_date) AS INTEGER) AS day,
    rpad(dayname(full_date), 9, ' ') AS weekday
FROM calendar
